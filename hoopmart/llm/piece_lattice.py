"""Segmenting words into pieces with joins and a Viterbi fold.

Every substring of a word that is a piece is an edge between two positions. The fold walks the
edges in the order of their ends, and keeps for each position the best path that leads there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, first, sort_array

from hoopmart.llm.piece_model import PieceModel

# A unigram model takes the path with the highest sum of scores.
_HAS_BEST_SCORE = """
    size(best) <= edge.stop OR best[edge.start].score + edge.score > best[edge.stop].score
"""
# A BPE model's scores only rank its merges, so a best sum would be another segmentation than the
# one that the model was trained with. Its path is the only one on which no merge across a border
# comes before the merges that build the pieces on either side. Such rivals end within this edge,
# so they lie between the path's last edge and this one. A single character comes last among the
# edges with its end, and has no rival to fear if all others had one.
_SURVIVES_MERGING = """
    size(best) <= edge.stop AND (
        edge.start IN (0, edge.stop - 1) OR NOT exists(
            slice(edges, best[edge.start].edge_no + 2, edge_no - best[edge.start].edge_no - 1),
            rival -> rival.start < edge.start AND rival.stop > edge.start
                AND rival.start >= previous.start
                AND rival.score >= element_at(edge.limits, rival.stop - edge.start)
                AND rival.score > element_at(previous.limits, rival.start - edge.start)
        )
    )
"""
_VITERBI = """
    aggregate(
        sequence(0, size(edges) - 1),
        array(struct(-1 AS edge_no, 0F AS score, CAST(array() AS array<int>) AS ids)),
        (best, edge_no) -> IF(
            {takes_edge},
            array_append(
                IF(size(best) > edge.stop, slice(best, 1, edge.stop), best),
                struct(
                    edge_no AS edge_no,
                    best[edge.start].score + edge.score AS score,
                    IF(
                        edge.id IS NULL,
                        concat(best[edge.start].ids, {byte_ids}),
                        array_append(best[edge.start].ids, edge.id)
                    ) AS ids
                )
            ),
            best
        ),
        best -> element_at(best, -1).ids
    )
"""
_BYTE_IDS = """
    transform(
        regexp_extract_all(hex(substring(word, edge.stop, 1)), '..', 0),
        digits -> array({ids})[int(conv(digits, 16, 10))]
    )
"""
# How much worse than the worst piece a unigram model rates a character that it doesn't know.
_UNKNOWN_PENALTY = 10


def segment_words(
    words: DataFrame, model: PieceModel, key: Sequence[str] = ("word",)
) -> DataFrame:
    """Add the piece `ids` of each normalised, non-empty `word`. `key` is unique and includes it.

    A character that is in no piece is spelled as its UTF-8 bytes. Rows that are partitioned by
    `key` are not shuffled again. The piece table is broadcast; the model file bounds its size.
    """
    carried = [column for column in words.columns if column not in key]
    pieces = words.sparkSession.createDataFrame(model.pieces)
    unknown_score = min(model.pieces["score"].to_pylist()) - _UNKNOWN_PENALTY
    first_start = f"greatest(stop - {model.longest_piece()}, 0)"
    edges = (
        words.selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr("*", f"explode(sequence({first_start}, stop - 1)) AS start")
        .selectExpr("*", "substring(word, start + 1, stop - start) AS piece")
        .join(broadcast(pieces), "piece", "left")
        .filter("id IS NOT NULL OR start = stop - 1")
        .selectExpr(
            *key,
            f"struct(stop, start, id, coalesce(score, {unknown_score}F) AS score, limits) AS edge",
            *(f"IF(stop = 1, {column}, NULL) AS {column}" for column in carried),
        )
    )
    lattices = edges.groupBy(*key).agg(
        sort_array(collect_list("edge")).alias("edges"),
        *(first(column, ignorenulls=True).alias(column) for column in carried),
    )
    return lattices.selectExpr(*words.columns, f"{_viterbi(model)} AS ids")


def _viterbi(model: PieceModel) -> str:
    fold = _VITERBI.format(
        takes_edge=_SURVIVES_MERGING if model.is_bpe else _HAS_BEST_SCORE,
        byte_ids=_BYTE_IDS.format(ids=", ".join(map(str, model.byte_ids))),
    )
    # Lambdas can't name a value, so the two shorthands are written out.
    fold = fold.replace("previous.", "edges[best[edge.start].edge_no].")
    return fold.replace("edge.", "edges[edge_no].")
