"""SentencePiece encoding that samples distinct segmentations, and the matching decoding.

Adding Gumbel noise to the log probability of every segmentation and keeping the top k yields k samples
without replacement. The noise is sampled top-down, so the maximum perturbed score of each set of paths
is known in advance. That is an exact heuristic for A*, which therefore reaches a complete path without
backtracking from each set it pops off the agenda (Maddison, Tarlow and Minka, "A* sampling", 2014;
Kool, van Hoof and Welling, "Stochastic beams and where to find them", 2019).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64

from pricetide.llm.arrays import (
    to_list_array,
    rebatch_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from pricetide.llm.columns import select_id_and_text
from pricetide.llm.lattice import Lattice, Vocabulary
from pricetide.llm.workers import cache_per_worker

# Upper bound on Gumbel noise generated from a 53-bit uniform random number.
_MAX_NOISE = 37.0
_STEPS_PER_CHUNK = 128
_SAMPLE_SCHEMA = "struct<ids array<int>, log_probability double, log_inclusion double, is_lossless boolean>"


def sample_segmentations(
    docs: DataFrame,
    model: bytes,
    samples: int = 2,
    alpha: float = 0.2,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return `doc_id`, the `keep` columns, and `samples` distinct segmentations of each row's full text.

    `model` is the contents of a SentencePiece model file. A lower `alpha` gives more varied pieces.
    Each sample has `ids`, `log_probability`, `log_inclusion` (the log probability of being sampled,
    for importance weighting) and `is_lossless` (whether decoding reproduces the text). A sample is
    lossy when the model normalizes the text, for example by treating U+2581 as a space.

    Sampling is deterministic given the seed, id and text, so duplicate rows get the same samples. If a
    text has fewer segmentations than requested, all are returned; a null or empty text has one, with no ids.
    """
    if samples < 1 or alpha < 0:
        raise ValueError(
            "There must be at least one sample, and alpha must not be negative"
        )
    get_vocabulary = cache_per_worker(docs.sparkSession, Vocabulary, model)
    doc_id = col("doc_id").cast("long")
    passthrough = struct(
        doc_id.alias("doc_id"),
        *[name for name in keep if name not in ("doc_id", "samples")],
    )
    input_df = select_id_and_text(
        docs, xxhash64(lit(seed), doc_id).alias("key"), passthrough.alias("kept")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            segmentations = sample_batch(
                get_vocabulary(),
                batch["text"],
                batch["key"].to_pylist(),
                samples,
                alpha,
            )
            yield pa.record_batch({"kept": batch["kept"], "samples": segmentations})

    schema = input_df.select(
        "kept", lit(None).cast(f"array<{_SAMPLE_SCHEMA}>").alias("samples")
    ).schema
    return input_df.mapInArrow(encode_batches, schema).select("kept.*", "samples")


def decode_pieces(
    df: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode `ids_col` into `text_col`, adding or replacing it. Nulls stay null; unknown ids fail the job."""
    get_vocabulary = cache_per_worker(df.sparkSession, Vocabulary, model)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return get_vocabulary().decode(id_lists)

    return df.withColumn(text_col, decode(ids_col))


def sample_batch(
    vocabulary: Vocabulary,
    texts: pa.Array,
    keys: Sequence[int],
    samples: int,
    alpha: float,
) -> pa.Array:
    """Sample segmentations for each text. Each text has its own search; lattice descents are batched across texts."""
    lattice = Lattice(vocabulary, vocabulary.normalize(texts), alpha)
    searches = [_AStarSearch(lattice, key, samples) for key in keys]
    sizes = np.diff(lattice.text_starts).tolist()
    for _ in range(samples):
        start_bytes = [
            search.branch() if search.agenda else size
            for search, size in zip(searches, sizes, strict=True)
        ]
        random_draws = np.concatenate(
            [search.dice(size) for search, size in zip(searches, sizes, strict=True)]
        )
        edges, offsets = lattice.descend(np.array(start_bytes), random_draws)
        for search, (start, end) in zip(
            searches, pairwise(offsets.tolist()), strict=True
        ):
            search.arrive(edges[start:end])

    results = [sample for search in searches for sample in search.results()]
    paths, log_probabilities, log_inclusions = zip(*results, strict=True)
    ids = to_list_array(
        lattice.piece.take(np.concatenate(paths)),
        lengths_to_offsets(list(map(len, paths))),
    )
    sample_offsets = lengths_to_offsets([len(search.found) for search in searches])
    is_lossless = pc.equal(
        vocabulary.decode(ids),
        texts.fill_null("").take(offsets_to_row_indices(sample_offsets)),
    )
    field_names = ["ids", "log_probability", "log_inclusion", "is_lossless"]
    return to_list_array(
        pa.StructArray.from_arrays(
            [ids, log_probabilities, log_inclusions, is_lossless], field_names
        ),
        sample_offsets,
    )


@dataclass(order=True)
class _PathSet:
    """The set of paths that start with `prefix` and continue along any edge not in `taken`."""

    lowness: float
    prefix: np.ndarray = field(compare=False)
    log_probability: float = field(compare=False, default=0.0)
    taken: tuple[int, ...] = field(compare=False, default=())


class _AStarSearch:
    """A* search over one text's segmentations. A set's cost, `lowness`, is its negated maximum perturbed score."""

    def __init__(self, lattice: Lattice, key: int, samples: int) -> None:
        self.lattice, self.wanted = lattice, samples
        self.random = np.random.Generator(np.random.SFC64(key % 2**64))
        self.agenda = [_PathSet(-self.random.gumbel(), np.zeros(0, np.intp))]
        self.current: _PathSet | None = None
        self.found: list[tuple[np.ndarray, float]] = []

    def dice(self, count: int) -> np.ndarray:
        return self.random.bit_generator.random_raw((count + 1) // 2).view(np.uint32)[
            :count
        ]

    def branch(self) -> int:
        """Pop the best path set from the agenda and sample its next edge. Return the byte offset to descend from."""
        lattice = self.lattice
        path_set = self.agenda.pop(0)
        if path_set.taken:
            free_edges = self._free_edges(path_set.taken)
            path_set.taken += (
                free_edges[
                    np.argmax(
                        lattice.log_chance[free_edges]
                        + self.random.gumbel(size=len(free_edges))
                    )
                ],
            )
        self.current = path_set
        return sum(lattice.length[[*path_set.prefix, *path_set.taken[-1:]]].tolist())

    def arrive(self, suffix: np.ndarray) -> None:
        """Record the completed path and add the path sets that branch off it to the agenda."""
        if self.current is None:
            return
        lattice, path_set, self.current = self.lattice, self.current, None
        path = np.concatenate(
            [path_set.prefix, np.array(path_set.taken[-1:], np.intp), suffix]
        )
        edge_log_probs = lattice.log_chance.take(path)
        prefix_log_probs = np.concatenate([[0.0], edge_log_probs.cumsum()])
        self.found.append((path, prefix_log_probs[-1]))

        if path_set.taken and (free_edges := self._free_edges(path_set.taken)):
            log_mass = path_set.log_probability + np.logaddexp.reduce(
                lattice.log_chance[free_edges], keepdims=True
            )
            self._offer(
                _PathSet(
                    self._lowness(log_mass, path_set)[0],
                    path_set.prefix,
                    path_set.log_probability,
                    path_set.taken,
                )
            )
        for chunk_start in range(len(path) - len(suffix), len(path), _STEPS_PER_CHUNK):
            capacity = self.wanted + 1 - len(self.found)
            if (
                len(self.agenda) == capacity
                and prefix_log_probs[chunk_start] + _MAX_NOISE
                < -self.agenda[-1].lowness
            ):
                break
            branch_points = chunk_start + np.flatnonzero(
                edge_log_probs[chunk_start : chunk_start + _STEPS_PER_CHUNK] < 0
            )
            costs = self._lowness(
                prefix_log_probs[branch_points]
                + np.log(-np.expm1(edge_log_probs[branch_points])),
                path_set,
            )
            for index in costs.argsort()[:capacity].tolist():
                branch_point = branch_points[index]
                self._offer(
                    _PathSet(
                        costs[index],
                        path[:branch_point],
                        prefix_log_probs[branch_point],
                        (path[branch_point],),
                    )
                )

    def results(self) -> Iterator[tuple[np.ndarray, float, float]]:
        """Yield each path with its log probability and log inclusion probability.

        A path is included if its perturbed score exceeds that of the best unsampled path.
        """
        threshold_cost = self.agenda[0].lowness if self.agenda else math.inf
        for path, log_probability in self.found:
            margin = log_probability + threshold_cost
            yield path, log_probability, (
                margin
                if margin < -40
                else math.log(-math.expm1(-math.exp(min(margin, 40))))
            )

    def _offer(self, path_set: _PathSet) -> None:
        """Insert into the sorted agenda, keeping one entry per remaining sample plus one for the inclusion threshold."""
        self.agenda = sorted([*self.agenda, path_set])[
            : self.wanted + 1 - len(self.found)
        ]

    def _lowness(self, log_masses: np.ndarray, parent: _PathSet) -> np.ndarray:
        """Sample a Gumbel score for each log mass, truncated at the score of `parent`, and return it negated."""
        return np.logaddexp(
            parent.lowness, -log_masses - self.random.gumbel(size=len(log_masses))
        )

    def _free_edges(self, taken: tuple[int, ...]) -> list[int]:
        node = self.lattice.source[taken[0]]
        return [
            edge
            for edge in range(*self.lattice.first_edge[node : node + 2])
            if edge not in taken
        ]
