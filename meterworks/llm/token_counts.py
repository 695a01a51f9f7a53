"""Token counting with vectorised BPE merges.

The pre-tokens of a batch are stored in one ragged array of symbols. Each step merges the lowest-ranked pair of
every pre-token in parallel, and the symbols that remain are its tokens. Pre-tokens come from the tokenizer file's
own normaliser and pre-tokeniser, so Unicode handling matches the tokenizers library exactly.

A very long pre-token would need one step for each of thousands of ranks. It is therefore split at boundaries that
no merge can cross, and the segments are merged in parallel with the same result.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meterworks.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    struct_array,
)
from meterworks.llm.batches import apply_text_udf, slice_by_size, expand_struct
from meterworks.llm.pieces import PIECE_SLICE_BYTES, split_pieces

_NO_MERGE = np.iinfo(np.int32).max
_NO_PAIR = np.iinfo(np.int64).max
_CHARACTERS_PER_BATCH = 1 << 17
_LONG_SEQUENCE = 512
_STEPS_BETWEEN_SPLITS = 16


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each ``text``, without truncation or added tokens.

    ``tokenizer_path`` points to a byte-level BPE model in the JSON format of the tokenizers library, whose pre-tokens
    end at word boundaries. It is read only on the driver. A special token within a text counts as one token.
    Null and empty texts count as 0. The row count is unchanged; existing columns with these two names are replaced.
    """
    counter = TokenCounter(Path(tokenizer_path).read_text("utf-8"))
    return expand_struct(
        docs,
        apply_text_udf(
            counter.count, "n_bytes long, n_tokens long", limit=PIECE_SLICE_BYTES
        ),
    )


class MergeTable:
    """Lookup table of BPE merge rules, built from (left, right, merged) symbol rows in rank order."""

    def __init__(self, merges: np.ndarray):
        self.left, self.right, self.merged = merges.T
        self.n_symbols = merges.max(initial=0) + 1
        creation_rank = np.full(self.n_symbols, -1)
        np.maximum.at(creation_rank, self.merged, np.arange(len(merges)))
        if (
            np.maximum(creation_rank[self.left], creation_rank[self.right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "Every merge must rank after the merges that make its two parts"
            )
        pairs = _pack(self.left, self.right)
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], _NO_PAIR)
        self.ranks = np.append(order, _NO_MERGE).astype(np.int32)

    def count_survivors(
        self, symbols: np.ndarray, lengths: np.ndarray, cut_from: int = _LONG_SEQUENCE
    ) -> np.ndarray:
        """Return the number of symbols left in each non-empty sequence after all merges are applied.

        Sequences are split into independent segments if any has at least ``cut_from`` symbols. Counts are unaffected.
        """
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        step = 0
        should_split = lengths.max(initial=0) >= cut_from
        while len(active):
            if should_split and step % _STEPS_BETWEEN_SPLITS == 0:
                parents, lengths = self._independent_parts(symbols, lengths)
                active = active[parents]
            step += 1
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            merged = self.merged[ranks[positions]]

            n_merged = np.diff(np.searchsorted(positions, offsets))
            np.subtract.at(token_counts, active, n_merged)
            active = active[can_merge]
            lengths = (lengths - n_merged)[can_merge]
            keep_mask[positions + 1] = False
            ranks[positions] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            positions = np.flatnonzero(ranks == -1)
            symbols[positions] = merged
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._rank(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        return token_counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack(left, right)
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE)

    def _independent_parts(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split between symbols that can never share a token. Return each segment's sequence index and length."""
        pairs = _pack(symbols[:-1], symbols[1:])
        offsets = lengths_to_offsets(lengths)
        is_boundary = np.pad(
            self._joinable[np.searchsorted(self._joinable, pairs)] != pairs, 1
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return parent_indices(offsets)[boundaries[:-1]], np.diff(boundaries)

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Sorted symbol pairs that can be adjacent across a merge boundary, including partially merged operands."""
        rules_by_symbol = np.argsort(self.merged)
        n_rules = np.bincount(self.merged, minlength=self.n_symbols)
        rule_offsets = lengths_to_offsets(n_rules)

        def get_producing_rules(symbols: np.ndarray) -> np.ndarray:
            return rules_by_symbol[
                concat_ranges(rule_offsets[symbols], n_rules[symbols])
            ]

        levels = [self.pairs[:-1]]
        while len(levels[-1]):
            left, right = np.divmod(levels[-1], 1 << 32)
            left_expanded = _pack(
                self.right[get_producing_rules(left)], np.repeat(right, n_rules[left])
            )
            right_expanded = _pack(
                np.repeat(left, n_rules[right]), self.left[get_producing_rules(right)]
            )
            levels.append(np.union1d(left_expanded, right_expanded))
        return np.append(np.unique(np.concatenate(levels)), _NO_PAIR)


class TokenCounter:
    """Counts tokens in batches of texts for a given tokenizer definition."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_bpe(config)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        if len(self.pre_tokenizer.pre_tokenize_str("one, two three.")) != 5:
            raise ValueError(
                "The tokenizer must split words from each other and from punctuation"
            )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        model = config["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        self.merges = MergeTable(np.array(merge_rules, np.int64).reshape(-1, 3))
        alphabet = [token for token in vocabulary if len(token) == 1]
        self.inner_symbol, self.last_symbol = np.zeros(
            (2, ord(max(alphabet)) + 1), np.int32
        )
        for character in alphabet:
            self.inner_symbol[ord(character)] = vocabulary[character]
            self.last_symbol[ord(character)] = vocabulary[character + word_suffix]

    def count(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        """Return the byte count and token count of each text."""
        pieces = split_pieces(texts)
        tokens_per_piece = np.zeros(len(pieces.distinct), np.int64)
        for batch in slice_by_size(
            [len(piece) for piece in pieces.distinct], _CHARACTERS_PER_BATCH
        ):
            tokens_per_piece[batch] = self._count_pieces(pieces.distinct[batch])
        n_tokens = row_sums(tokens_per_piece[pieces.indices], pieces.bounds)
        return struct_array(n_bytes=pc.binary_length(texts), n_tokens=n_tokens)

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        pre_tokens, offsets, n_special = [], [0], []
        for piece in pieces:
            segments = self.special.split(piece)
            for text in (
                map(self.normalizer.normalize_str, segments)
                if self.normalizer is not None
                else segments
            ):
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self.pre_tokenizer.pre_tokenize_str(text)
                    if pre_token
                ]
            offsets.append(len(pre_tokens))
            n_special.append(len(segments) - 1)

        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self.inner_symbol[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self.last_symbol[code_points[last_indices]]
        return (
            row_sums(self.merges.count_survivors(symbols, lengths), np.array(offsets))
            + n_special
        )


def _pack(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, where pairs start at consecutive positions, as in ``aaaa``."""
    indices = np.arange(len(positions))
    runs = run_offsets(positions - indices)
    return positions[(indices - np.repeat(runs[:-1], np.diff(runs))) % 2 == 0]


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers that add no space are supported"
        )
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
        if re.search("[ .,]", token["content"]):
            unsupported.append("spaces or punctuation in special tokens")
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
