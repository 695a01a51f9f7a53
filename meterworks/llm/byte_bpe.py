"""Byte-level BPE: encoding with the tokenizers library, and decoding by inverting its byte-to-character mapping.

The library operates on characters, so each byte is mapped to one printable character. A token is a byte sequence
and may end in the middle of a multi-byte character.
"""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from meterworks.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    unpack_binary_array,
    list_array,
    parent_indices,
    concat_ranges,
    row_sums,
    struct_array,
)
from meterworks.llm.batches import apply_text_udf, slice_by_size, expand_struct
from meterworks.llm.pieces import PIECE_SLICE_BYTES, split_pieces

OUTPUT_COLUMN_TYPES = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "n_tokens": "long",
    "token_starts": "array<int>",
    "token_ends": "array<int>",
    "n_split_tokens": "long",
    "decoded_bytes": "binary",
}

# Visible Latin-1 characters map to their own byte value; the remaining bytes map to code points starting at U+0100.
_NON_PRINTING_BYTES = [
    byte for byte in range(256) if chr(byte).isspace() or not chr(byte).isprintable()
]
_BYTE_TO_CHARACTER = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTING_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_OFFSET_COLUMNS = {"token_starts", "token_ends", "n_split_tokens"}
_CHARACTERS_PER_BATCH = 1 << 12
_PIECES_PER_BATCH = 1 << 16


class ByteBPE:
    """A byte-level BPE tokenizer, loaded on the driver from a file with one base64 token and its rank per line.

    Text is pre-tokenized with the library's default pattern: contractions; letters, digits or symbols with one
    leading space; whitespace. Within each pre-token, adjacent pairs are merged whenever their concatenated bytes
    are in the vocabulary, in order of the merged token's rank.
    """

    def __init__(self, ranks_file: str):
        lines = map(bytes.split, Path(ranks_file).read_bytes().strip().splitlines())
        ranks = {
            base64.b64decode(b64)
            .decode("latin-1")
            .translate(_BYTE_TO_CHARACTER): int(n)
            for b64, n in lines
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        # Pieces are deduplicated before they reach the model, so its cache would never be hit.
        self.tokenizer = Tokenizer(
            models.BPE(ranks, merges, ignore_merges=True, cache_capacity=0)
        )
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        token_bytes = {
            rank: token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
            for token, rank in ranks.items()
        }
        self.token_bytes = pa.array(
            map(token_bytes.get, range(max(token_bytes) + 1)), pa.large_binary()
        )

    def encode_texts(
        self, texts: pa.LargeBinaryArray, columns: Sequence[str]
    ) -> pa.ChunkedArray:
        """Encode each distinct piece in the batch once, then assemble each text's tokens from its pieces."""
        pieces = split_pieces(texts)
        with_spans = not _OFFSET_COLUMNS.isdisjoint(columns)
        piece_lengths = np.fromiter(map(len, pieces.distinct), np.int64)
        ids, spans, n_tokens = self._encode_pieces(
            pieces.distinct, piece_lengths, with_spans
        )
        first_token = lengths_to_offsets(n_tokens)

        def assemble_chunk(chunk: slice) -> pa.StructArray:
            offsets = pieces.bounds[chunk.start : chunk.stop + 1]
            piece_indices = pieces.indices[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            token_indices = concat_ranges(
                first_token[piece_indices], n_tokens[piece_indices]
            )
            token_offsets = lengths_to_offsets(n_tokens[piece_indices])[offsets]
            flat_ids = ids[token_indices]
            fields = {
                "token_ids": list_array(flat_ids, token_offsets),
                "packed_ids": binary_array(
                    flat_ids.astype("<u4").view(np.uint8), 4 * token_offsets
                ),
                "n_tokens": np.diff(token_offsets),
            }
            if with_spans:
                piece_starts = lengths_to_offsets(piece_lengths[piece_indices])
                shift = np.repeat(
                    (
                        piece_starts[:-1]
                        - piece_starts[offsets][parent_indices(offsets)]
                    ).astype(np.int32),
                    n_tokens[piece_indices],
                )
                starts = spans[token_indices, 0] + shift
                ends = spans[token_indices, 1] + shift
                fields["token_starts"], fields["token_ends"] = (
                    list_array(x, token_offsets) for x in (starts, ends)
                )
                overlaps = np.append(starts < np.roll(ends, 1), False)
                overlaps[token_offsets] = False
                fields["n_split_tokens"] = row_sums(overlaps, token_offsets)
            if "decoded_bytes" in columns:
                fields["decoded_bytes"] = self.decode_ids(fields["token_ids"])
            return struct_array(**{name: fields[name] for name in columns})

        return pa.chunked_array(
            [
                assemble_chunk(chunk)
                for chunk in slice_by_size(np.diff(pieces.bounds), _PIECES_PER_BATCH)
            ]
        )

    def decode_ids(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each sequence to bytes, returning null if it is null or contains a null or unknown id."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        tokens = self.token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.token_bytes)))
        )
        is_valid = np.asarray(sequences.is_valid())
        if tokens.null_count:
            is_valid = is_valid & (row_sums(np.asarray(tokens.is_null()), offsets) == 0)
            tokens = tokens.fill_null(b"")
        data, byte_offsets = unpack_binary_array(tokens)
        return pc.if_else(is_valid, binary_array(data, byte_offsets[offsets]), None)

    def _encode_pieces(
        self, pieces: list[str], lengths: np.ndarray, with_spans: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the token ids, their spans within each piece (if requested), and the token count per piece."""
        ids = [np.zeros(0, np.int32)]
        spans = [np.zeros((0, 2), np.int32)]
        n_tokens = np.zeros_like(lengths)
        for chunk in slice_by_size(lengths, _CHARACTERS_PER_BATCH):
            encoding = self.tokenizer.encode(
                pieces[chunk], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            n_tokens[chunk] = np.bincount(encoding.word_ids)
            if with_spans:
                spans.append(np.array(encoding.offsets, np.int32))
        return np.concatenate(ids), np.concatenate(spans), n_tokens


def encode(
    docs: DataFrame, bpe: ByteBPE, columns: Sequence[str] = ("token_ids", "n_tokens")
) -> DataFrame:
    """Tokenize the full ``text`` of each row and add the requested ``columns``, chosen from:

    - ``token_ids``, or ``packed_ids``: the same ids as little-endian 32-bit integers, as stored in training files;
    - ``token_starts``, ``token_ends``: half-open spans in code points. Tokens that share a character all span it;
    - ``n_tokens``, and ``n_split_tokens``: the number of tokens that start in the middle of a character;
    - ``decoded_bytes``: the decoded ids, for round-trip validation without a second Python process per task.

    Special tokens are treated as plain text. Null and empty texts produce no tokens. The row count is unchanged,
    and existing columns with the requested names are overwritten.
    """
    schema = ", ".join(f"{name} {OUTPUT_COLUMN_TYPES[name]}" for name in columns)
    encoded = apply_text_udf(
        lambda texts: bpe.encode_texts(texts, columns), schema, limit=PIECE_SLICE_BYTES
    )
    return expand_struct(docs, encoded)


def decode(df: DataFrame, bpe: ByteBPE) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_bytes`` and ``decoded_text`` columns.

    Token bytes are concatenated before UTF-8 decoding, which restores characters that were split across tokens.
    Only a character that is still incomplete, such as at the end of a truncated sequence, becomes U+FFFD. A null
    list, or one containing a null or unknown id, decodes to null. The row count is unchanged, and existing columns
    with these two names are overwritten.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            for chunk in slice_by_size(pc.list_value_length(sequences).fill_null(0)):
                yield bpe.decode_ids(sequences[chunk])

    decoded = arrow_udf(decode_batches, "binary")(col("token_ids").cast("array<int>"))
    df = df.withColumn("decoded_bytes", decoded)
    return df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )
