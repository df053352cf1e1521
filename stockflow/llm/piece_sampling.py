"""Sample SentencePiece segmentations deterministically by row key, and decode them losslessly."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockflow.errors import ConfigurationError
from stockflow.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from stockflow.llm.frames import as_text, chunk_udf, with_struct_fields
from stockflow.llm.piece_lattice import NO_PIECE, PieceLattice
from stockflow.llm.vocabularies import read_vocabulary

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Separator prepended to each text in a chunk. It never occurs in UTF-8, so no piece can span two texts.
_BOUNDARY = b"\xff"
# Above this, the weight ratio of two paths to the same position could overflow a double.
_MAX_ALPHA = 2


class PieceModel:
    """A SentencePiece model with byte fallback that samples segmentations in proportion to likelihood ** ``alpha``.

    A unigram model's scores are log probabilities. A BPE model has only merge ranks, which are converted
    to probabilities using Zipf's law. Texts are not normalised, and a literal whitespace marker is encoded
    with byte fallback, so that every text round-trips exactly.
    """

    def __init__(self, model_proto: bytes, alpha: float = 0.5) -> None:
        if not 0 <= alpha <= _MAX_ALPHA:
            raise ValueError(f"alpha must lie between 0 and {_MAX_ALPHA}")
        model = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(model.get_piece_size())
        fallbacks = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, fallbacks)):
            raise ConfigurationError(
                "lossless encoding needs a SentencePiece model with byte fallback"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        # Exclude pieces with out-of-vocabulary characters, which could create dead ends in the lattice.
        pieces = {
            text.encode(): piece_id
            for text, piece_id in vocab.items()
            if all(c in vocab for c in text)
        }

        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(frequencies / frequencies.sum())
        self.lattice = PieceLattice(pieces, fallbacks, alpha * scores)
        self.prefix = (
            b" " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else b""
        )

        bytes_by_id = {piece_id: text.encode() for text, piece_id in vocab.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(fallbacks)
        }
        # All out-of-vocabulary ids map to an extra, empty entry at the end.
        decode_table = [
            bytes_by_id.get(piece_id, b"") for piece_id in range(len(piece_ids) + 1)
        ]
        self.spellings = np.frombuffer(b"".join(decode_table), np.uint8)
        self.spelling_lengths = np.array(
            [len(piece_bytes) for piece_bytes in decode_table]
        )
        self.spelling_starts = lengths_to_offsets(self.spelling_lengths)

    def encode(
        self, texts: list[bytes], seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of sampled piece ids for the UTF-8 texts, and each text's offsets into it."""
        parts = [_BOUNDARY + (text and self.prefix + text) for text in texts]
        starts = lengths_to_offsets([len(part) for part in parts])
        data = np.frombuffer(b"".join(parts), np.uint8)
        position_seeds = np.repeat(seeds - starts[:-1], np.diff(starts)) + np.arange(
            len(data)
        )
        sampled_ids = self.lattice.sample(
            data, np.append(0, position_seeds).view(np.uint64)
        )
        sampled_ids[starts[:-1] + 1] = NO_PIECE
        ends = np.flatnonzero(sampled_ids != NO_PIECE)
        return sampled_ids[ends], np.searchsorted(ends, starts, "right")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each sequence of piece ids, delimited by ``offsets``, to bytes."""
        oov_id = len(self.spelling_lengths) - 1
        ids = np.where(ids < 0, oov_id, np.minimum(ids, oov_id)).astype(np.int64)
        lengths = self.spelling_lengths[ids]
        data = self.spellings[concat_ranges(self.spelling_starts[ids], lengths)]
        return [
            part.tobytes().removeprefix(self.prefix)
            for part in np.split(data, lengths_to_offsets(lengths)[offsets[1:-1]])
        ]


def load_piece_model(spark: SparkSession, path: str, alpha: float = 0.5) -> PieceModel:
    """Load a SentencePiece ``.model`` file."""
    return PieceModel(read_vocabulary(spark, path), alpha)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a sampled segmentation as ``piece_ids`` and ``n_pieces``, plus a ``lossless`` round-trip flag.

    Sampling depends only on the text, the key and ``seed``, so it is deterministic across retries,
    repartitioning and duplicate rows. Use a different seed for each epoch. Null keys are allowed. Null and
    empty texts produce no pieces. Texts are not truncated, and existing output columns are overwritten.
    """

    def encode(
        chunk: pa.Array, seeds: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, list[bool]]:
        texts = chunk.fill_null(b"").to_pylist()
        ids, offsets = model.encode(texts, seeds.to_numpy())
        lossless = [
            decoded == text
            for decoded, text in zip(model.decode(ids, offsets), texts, strict=True)
        ]
        return to_list_array(ids, offsets), np.diff(offsets), lossless

    encode_udf = chunk_udf(
        encode, "piece_ids array<int>, n_pieces long, lossless boolean"
    )
    row_seed = F.xxhash64(F.lit(seed).cast("long"), F.col(key_column).cast("string"))
    return with_struct_fields(
        docs, encode_udf(as_text(text_column).cast("binary"), row_seed)
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode each array of piece ids into a ``decoded`` column, overwriting it if it exists.

    A null array decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 bytes become replacement characters.
    """

    def decode(id_lists: pa.Array) -> list[list[str]]:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = model.decode(
            pc.list_flatten(id_lists).fill_null(NO_PIECE).to_numpy(), offsets
        )
        return [[text.decode(errors="replace") for text in texts]]

    return with_struct_fields(
        df, chunk_udf(decode, "decoded string")(F.col(ids_column).cast("array<int>"))
    )
