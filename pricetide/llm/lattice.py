"""A SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from pricetide.llm.arrays import (
    deduplicate_rows,
    to_ragged_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
)

_SPACE_MARK = "▁"
# Pieces are compared as UTF-8, with the marker replaced by a space. Unknown characters score 10 nats below the rarest piece.
_UNKNOWN_PENALTY = 10.0
_ZIPF_SHIFT = 10


class Vocabulary:
    """The pieces of a SentencePiece model, stored as a byte trie with a log probability per piece.

    Unigram models provide log probabilities. BPE models only rank pieces, so theirs are derived from Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(processor.get_piece_size()))
        names = processor.id_to_piece(piece_ids)
        scores = np.array(processor.get_score(piece_ids))
        predicates = [
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        ]
        is_byte, is_control, is_unknown, is_unused = (
            np.array(predicate(piece_ids)) for predicate in predicates
        )
        normal_ids = np.flatnonzero(~(is_byte | is_control | is_unknown | is_unused))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (np.arange(len(normal_ids)) + _ZIPF_SHIFT)
            scores[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
        scores[is_byte | is_unknown] = scores[normal_ids].min() - _UNKNOWN_PENALTY
        self.scores = scores

        encoded_pieces = [name.replace(_SPACE_MARK, " ").encode() for name in names]
        self.byte_pieces = np.flatnonzero(is_byte)
        for byte, piece in enumerate(self.byte_pieces):
            encoded_pieces[piece] = bytes([byte])
        for piece in np.flatnonzero(is_control | is_unknown).tolist():
            encoded_pieces[piece] = processor.decode([piece]).encode()
        self.spellings = pa.array(encoded_pieces, pa.large_binary())
        self.prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""

        # A trie arc is keyed by (node, byte). Its target node is its position in the index plus one.
        arcs, terminal_nodes = {}, []
        for piece in normal_ids.tolist():
            node = 0
            for byte in encoded_pieces[piece]:
                node = arcs.setdefault(node << 8 | byte, len(arcs) + 1)
            terminal_nodes.append(node)
        self.arcs = pd.Index(list(arcs))
        self.piece_at = np.full(len(arcs) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = normal_ids
        self.is_spanned = np.zeros(1 << 16, bool)
        self.is_spanned[
            [
                a << 8 | b
                for piece in normal_ids
                for a, b in pairwise(encoded_pieces[piece])
            ]
        ] = True
        self.is_spanned.reshape(256, 256)[:, 0x80:0xC0] = True

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalization, treating null as an empty string."""
        normalized = (
            self.processor.normalize(text or "") for text in texts.to_pylist()
        )
        return pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalized], pa.large_string()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece IDs to text. Null lists stay null, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        if flat_ids.null_count:
            raise ValueError("A piece id is null")
        data, offsets = to_ragged_array(self.spellings.take(flat_ids))
        text_offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = [
            str(data[start:end], "utf-8", "replace").removeprefix(self.prefix)
            for start, end in pairwise(text_offsets)
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


class Lattice:
    """All segmentations of a batch of normalized texts, with probabilities proportional to exp(`alpha` * score).

    Texts are split into words wherever no piece spans two adjacent bytes, and the sublattice of each
    distinct word is built only once. A node is a byte position in a distinct word. Its outgoing edges
    start at `first_edge[node]`, and each has a `piece`, a `length` and a transition log probability,
    `log_chance`.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float) -> None:
        data, self.text_starts = to_ragged_array(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.is_spanned.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.text_starts] = True
        self.word_starts = np.flatnonzero(is_boundary)
        word_bytes, offsets, word_ids = deduplicate_rows(data, self.word_starts)
        self.word_nodes = offsets[word_ids]

        bytes_left = offsets[1:][offsets_to_row_indices(offsets)] - np.arange(
            len(word_bytes)
        )
        self.first_edge, self.piece, self.length = _build_edges(
            vocabulary, word_bytes, bytes_left
        )
        self.source = offsets_to_row_indices(self.first_edge).astype(np.int32)
        self.target = np.where(
            self.length < bytes_left[self.source], self.source + self.length, -1
        ).astype(np.int32)
        self.log_chance = self._log_chances(
            alpha * vocabulary.scores[self.piece], bytes_left
        )
        # Accumulate as integers so that a word's thresholds do not depend on the preceding words.
        cumulative_probs = lengths_to_offsets(
            (np.exp(self.log_chance) * 2**32).astype(np.int64)
        )
        self._thresholds = (
            (cumulative_probs[1:] - cumulative_probs[self.first_edge[self.source]])
            .clip(max=2**32 - 1)
            .astype(np.uint32)
        )
        self._thresholds[self.first_edge[1:] - 1] = 2**32 - 1

    def descend(
        self, start_offsets: np.ndarray, random_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from byte `start_offsets[i]` to the end of each text, as a ragged array of edges.

        `random_values` holds a random 32-bit integer per byte. Sampling is vectorized across all words of all texts.
        """
        text_indices = offsets_to_row_indices(
            np.searchsorted(self.word_starts, self.text_starts)
        )
        positions = np.maximum(
            self.word_starts[:-1], (self.text_starts[:-1] + start_offsets)[text_indices]
        )
        remaining_words = np.flatnonzero(positions < self.word_starts[1:])
        positions, nodes = (
            positions[remaining_words],
            (self.word_nodes + positions - self.word_starts[:-1])[remaining_words],
        )
        sampled_edges = np.full(len(random_values), -1, np.int32)
        while len(positions):
            edges = self.first_edge.take(nodes)
            draws = random_values.take(positions)
            pending = np.flatnonzero(draws > self._thresholds.take(edges))
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                pending = pending.compress(
                    draws.take(pending) > self._thresholds.take(next_edges)
                )
            sampled_edges[positions], nodes = edges, self.target.take(edges)
            active = np.flatnonzero(nodes >= 0)
            positions = (positions + self.length.take(edges)).take(active)
            nodes = nodes.take(active)
        piece_starts = np.flatnonzero(sampled_edges >= 0)
        return sampled_edges.take(piece_starts).astype(np.intp), np.searchsorted(
            piece_starts, self.text_starts
        )

    def _log_chances(self, scores: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        """Compute each edge's log probability given its source node, using the backward algorithm over each word."""
        backward_scores = np.zeros(len(bytes_left) + 1)
        level = bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0)))
        level = level[self.source]
        order = np.argsort(level, kind="stable")
        for start, end in pairwise(find_run_offsets(level[order]).tolist()):
            edges = order[start:end]
            sources = self.source[edges]
            log_weights = scores[edges] + backward_scores[self.target[edges]]
            group_offsets = find_run_offsets(sources)
            group_starts = group_offsets[:-1]
            group_sizes = np.diff(group_offsets)
            maxima = np.maximum.reduceat(log_weights, group_starts)
            log_totals = maxima + np.log(
                np.add.reduceat(
                    np.exp(log_weights - maxima.repeat(group_sizes)), group_starts
                )
            )
            backward_scores[sources[group_starts]], scores[edges] = (
                log_totals,
                log_weights - log_totals.repeat(group_sizes),
            )
        return scores


def _build_edges(
    vocabulary: Vocabulary, data: np.ndarray, bytes_left: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the pieces starting at each byte, longest first. Return per-byte offsets, piece IDs and lengths."""
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    char_widths = np.zeros(len(data), np.int16)
    char_widths[char_starts] = np.diff(char_starts, append=len(data))
    is_unknown, edge_groups = char_widths > 0, []
    positions = char_starts
    nodes = np.zeros(len(char_starts), np.int64)
    length = 0
    while len(positions):
        nodes = (
            vocabulary.arcs.get_indexer(nodes << 8 | data.take(positions + length)) + 1
        )
        length += 1
        pieces = vocabulary.piece_at.take(nodes)
        matches = np.flatnonzero(pieces >= 0)
        sources = positions.take(matches)
        edge_groups.append((sources, pieces.take(matches), length))
        is_unknown[sources.compress(char_widths.take(sources) == length)] = False
        active = np.flatnonzero((nodes > 0) & (bytes_left.take(positions) > length))
        positions = positions.take(active)
        nodes = nodes.take(active)

    if len(vocabulary.byte_pieces):
        sources = np.flatnonzero(
            np.repeat(is_unknown[char_starts], char_widths[char_starts])
        )
        edge_groups.append((sources, vocabulary.byte_pieces[data[sources]], 1))
    else:
        edge_groups.append(
            (
                np.flatnonzero(is_unknown),
                vocabulary.processor.unk_id(),
                char_widths[is_unknown],
            )
        )

    offsets = lengths_to_offsets(
        np.bincount(
            np.concatenate([sources for sources, _, _ in edge_groups]),
            minlength=len(data),
        )
    )
    all_pieces = np.empty(offsets[-1], np.int32)
    lengths = np.empty(offsets[-1], np.int16)
    write_cursors = offsets[1:].copy()
    for sources, pieces, length in edge_groups:
        write_cursors[sources] = slots = write_cursors.take(sources) - 1
        all_pieces[slots], lengths[slots] = pieces, length
    return offsets, all_pieces, lengths
