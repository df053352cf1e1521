"""Purchase order fulfilment, supplier delivery performance and stock projection."""
