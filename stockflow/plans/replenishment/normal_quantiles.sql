-- The standard normal quantile of each service level in use.
SELECT service_level::DOUBLE AS service_level, z::DOUBLE AS z
FROM (
    VALUES
        ('0.94', '1.5547735945968528'),
        ('0.95', '1.6448536269514715'),
        ('0.96', '1.7506860712521695'),
        ('0.97', '1.8807936081512504'),
        ('0.99', '2.3263478740408408'),
        ('0.999', '3.090232306167813')
) AS known (service_level, z)
