"""Segment words into SentencePiece ids with a relational lattice, using only Spark SQL.

A word's substrings, up to the maximum piece length, are exploded and joined to the piece table to
produce the lattice edges. The edges are grouped by word and folded from left to right with the
Viterbi algorithm, which keeps the best path to each position.

A path is an array of integers, and the lexicographically smaller array is the better path. For a
unigram model it starts with the total cost of its pieces. BPE scores are merge priorities and
cannot be summed, so a BPE path lists the merges that build its pieces in the order they would be
applied. Greedy BPE always applies the best available merge, so its result is exactly the path that
sorts first. For both model types the array ends with one *marker* per piece, which encodes its id.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.llm.piece_model import BPE, PieceModel

# The fold copies its paths at every edge, so its cost is quadratic in the word length.
MAX_WORD_CHARACTERS = 128

# Bit layout of a step, from the lowest bits: position, rank, index in the merge chain, then the
# position and rank of the chain's first merge. A marker stores the piece id in the rank field.
_PLACE_BITS, _RANK_BITS, _CHAIN_BITS = 7, 20, 7
_CHAIN_SHIFT = _PLACE_BITS + _RANK_BITS
_FIRST_SHIFT = _CHAIN_SHIFT + _CHAIN_BITS
_POSITION_INCREMENT = 1 << _FIRST_SHIFT | 1
_MARK = 1 << 62
_COST_UNITS = 2**24


def build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Return each `piece` that encoding can produce, with the `steps` it adds to a path."""
    if len(model.pieces) > 1 << _RANK_BITS:
        raise ValueError(f"a model may have at most {1 << _RANK_BITS} pieces")
    vocabulary = {
        p: n for p, n in model.vocabulary.items() if len(p) <= MAX_WORD_CHARACTERS
    }
    rank_by_score = {
        score: n for n, score in enumerate(sorted(set(model.scores), reverse=True))
    }
    ranks = {piece: rank_by_score[model.scores[n]] for piece, n in vocabulary.items()}
    steps = {}
    for piece, piece_id in vocabulary.items():
        marker = _MARK | piece_id << _PLACE_BITS
        if model.model_type != BPE:
            steps[piece] = [round(-model.scores[piece_id] * _COST_UNITS), marker]
        elif len(merges := _compute_merge_steps(piece, ranks)) == len(piece) - 1:
            steps[piece] = [*merges, marker]
    return spark.createDataFrame(
        pa.table({"piece": list(steps), "steps": list(steps.values())})
    )


def segment_words(words: DataFrame, pieces: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece `ids` of each `word`.

    Words must contain only known characters and be at most `MAX_WORD_CHARACTERS` long. Rows must be
    unique on (`word`, `copy`); if they are partitioned by that key, no edges are shuffled. Other
    columns are passed through on the first edge. The broadcast piece table scales with the model.
    """
    max_piece_length = max(map(len, model.vocabulary))
    passthrough_cols = [name for name in words.columns if name not in ("word", "copy")]
    edges = (
        words.withColumn("end", F.expr("explode(sequence(1, length(word)))"))
        .withColumns(
            {name: F.when(F.col("end") == 1, F.col(name)) for name in passthrough_cols}
        )
        .withColumn(
            "length", F.expr(f"explode(sequence(1, least(end, {max_piece_length})))")
        )
        .withColumn("start", F.expr("end - length"))
        .withColumn("piece", F.expr("substring(word, start + 1, length)"))
        .join(F.broadcast(pieces), "piece")
    )
    if model.model_type == BPE:
        extend_by_char, extend_by_piece, empty_path = _add_mark, _extend_merges, []
    else:
        extend_by_char, extend_by_piece, empty_path = (
            _extend_costs,
            _extend_costs,
            [0, 0],
        )

    def relax_edge(paths: Column, edge: Column) -> Column:
        """Update the best path to the edge's end; a single-character edge initializes it."""
        prefix = F.get(paths, edge["start"])
        initialized = F.array_append(paths, extend_by_char(prefix, edge))
        best_path = F.least(F.get(paths, edge["end"]), extend_by_piece(prefix, edge))
        updated = F.array_append(F.slice(paths, 1, edge["end"]), best_path)
        return F.call_function("if", edge["length"] == 1, initialized, updated)

    def extract_ids(paths: Column) -> Column:
        markers = F.filter(F.element_at(paths, -1), lambda step: step >= _MARK)
        ids = F.transform(
            markers, lambda marker: F.shiftright(marker, _PLACE_BITS) % 2**_RANK_BITS
        )
        return ids.cast("array<int>")

    lattice = F.sort_array(F.collect_list(F.struct("end", "length", "start", "steps")))
    initial_paths = F.array(F.lit(empty_path)).cast("array<array<long>>")
    return edges.groupBy("word", "copy").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in passthrough_cols),
        F.aggregate(lattice, initial_paths, relax_edge, extract_ids).alias("ids"),
    )


def _add_mark(path: Column, edge: Column) -> Column:
    """Append a single character's marker, which needs no merge and sorts after all earlier ones."""
    return F.array_append(path, edge["steps"][0] + edge["start"] * _POSITION_INCREMENT)


def _extend_merges(path: Column, edge: Column) -> Column:
    def append_step(steps: Column, step: Column) -> Column:
        return F.array_append(steps, step + edge["start"] * _POSITION_INCREMENT)

    return F.sort_array(F.aggregate(edge["steps"], path, append_step))


def _extend_costs(path: Column, edge: Column) -> Column:
    """Extend a unigram path by one piece.

    The last piece's start follows the cost as a tie-breaker, so the longer piece is preferred.
    """
    sort_key = F.array(path[0] + edge["steps"][0], edge["start"].cast("long"))
    marker = edge["steps"][1] + edge["start"] * _POSITION_INCREMENT
    return F.concat(sort_key, F.slice(path, 3, MAX_WORD_CHARACTERS), F.array(marker))


def _compute_merge_steps(piece: str, ranks: dict[str, int]) -> list[int]:
    """Return the greedy BPE merge steps within a piece.

    There are fewer than `len(piece) - 1` steps if merging never produces the whole piece. A merge
    with higher priority than the one that enabled it is applied immediately after, forming a chain.
    """
    symbols = list(piece)
    steps = []
    chain_head = -1
    chain_index = 0
    while True:
        candidates, position = [], 0
        for i in range(len(symbols) - 1):
            if (rank := ranks.get(symbols[i] + symbols[i + 1])) is not None:
                candidates.append((rank << _PLACE_BITS | position, i))
            position += len(symbols[i])
        if not candidates:
            return steps
        merge, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        chain_head, chain_index = (
            (merge, 0) if merge > chain_head else (chain_head, chain_index + 1)
        )
        steps.append(chain_head << _FIRST_SHIFT | chain_index << _CHAIN_SHIFT | merge)
