"""Hard negatives for contrastive training, mined exactly.

For an anchor and one of its positives (near rows of the same label), good
negatives have another label and score almost as high as the positive. They
are found in cover trees. Every candidate gets one more component that brings
all to the same length, so that candidates lie on a sphere and the largest
inner product is the smallest angle. A tree node knows the widest angle
between its centre and anything below it, which bounds the scores below from
both sides: the search goes to the most promising nodes first and skips those
that lie outside an anchor's window of scores or below what it has already
found. Leaves are scored exactly in integers.

Candidates are dealt to trees of bounded size. Each tree returns its best rows
per anchor, and those are ranked once more. Of many equal vectors with one
label only the smallest ids can ever be returned, so the others are left out
before trees are built.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.common import cut_lineage, store
from cardwise.llm.vectors import EXACT, as_matrix, components, quantized

# Labels are dealt to so many cells, and a cell to trees of about TREE_ROWS rows:
# positives are looked for in the cell of the anchor's label only.
CELLS = 64
TREE_ROWS = 8_192
# Anchors that search a tree together.
ANCHOR_ROWS = 2_048
# A node has at most FANOUT children, whose angles are to be below SHRINK times its own;
# nodes of up to LEAF rows are not divided.
FANOUT, SHRINK, LEAF = 32, 0.8, 64
# Nodes that an anchor opens in the first step; the number doubles with every step.
FIRST_NODES = 4
# Relative rounding error allowed for in the bounds.
SLACK = 1e-6
LOWEST, HIGHEST = -(2**62), 2**62

_TREE = "ids array<long>, labels array<long>, vectors array<array<long>>, centres array<long>, angles array<double>, first array<long>, last array<long>, child array<long>, children array<long>"
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


@dataclass
class CoverTree:
    """Nodes in order of their level. Node ``n`` covers rows ``first[n]`` to ``last[n]`` (exclusive).

    ``centres`` are rows, ``angles`` the widest angle between a centre and its
    rows, and a node's children follow each other from ``child[n]`` on.
    """

    centres: np.ndarray
    angles: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    children: np.ndarray


def on_sphere(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more component, which makes up for the length each row lacks."""
    wide = vectors.astype(np.float64)
    lengths = (wide**2).sum(axis=1)
    longest = lengths.max(initial=0)
    if not longest:
        return np.column_stack([wide, np.ones(len(wide))])
    return np.column_stack([wide, np.sqrt(np.maximum(longest - lengths, 0))]) / np.sqrt(longest)


def angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def build_tree(points: np.ndarray) -> tuple[np.ndarray, CoverTree]:
    """An order of the unit vectors ``points`` and the cover tree over them in that order.

    The centres of a node's children are chosen one by one, each the row that
    is farthest from all earlier ones. So they are at least as far apart as
    the angle that they cover.
    """
    order = np.arange(len(points))
    nodes = [(0, len(points), 0, angle(points @ points[0]).max())]
    links: list[tuple[int, int]] = []
    for number, (first, last, centre, widest) in enumerate(nodes):  # grows as nodes are divided
        links.append((len(nodes), 0))
        if last - first <= LEAF or widest < SLACK:
            continue
        rows = order[first:last]
        inside = points[rows]
        nearest = inside @ points[centre]
        owner = np.zeros(len(rows), np.int64)
        centres = [centre]
        while len(centres) < FANOUT and angle(nearest.min()) > SHRINK * widest:
            centres.append(int(rows[nearest.argmin()]))
            cosine = inside @ points[centres[-1]]
            closer = cosine > nearest
            nearest[closer], owner[closer] = cosine[closer], len(centres) - 1
        by_owner = np.argsort(owner, kind="stable")
        order[first:last] = rows[by_owner]
        ends = first + np.searchsorted(owner[by_owner], np.arange(len(centres) + 1))
        angles = angle(nearest[by_owner])
        links[number] = (len(nodes), len(centres))
        for c, low, high in zip(centres, ends, ends[1:]):
            nodes.append((int(low), int(high), c, float(angles[low - first : high - first].max(initial=0))))
    first, last, centres, angles = map(np.array, zip(*nodes))
    child, children = np.array(links).T
    place = np.empty(len(points), np.int64)
    place[order] = np.arange(len(points))
    return order, CoverTree(place[centres], angles, first, last, child, children)


@dataclass
class Windows:
    """What to look for: scores from ``low`` to ``high`` for the anchor in row ``anchor``."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _first_of(order_by: list[np.ndarray], group: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` rows of every group, in ascending order of ``order_by``."""
    order = np.lexsort([*reversed(order_by), group])
    in_order = group[order]
    return order[np.arange(len(order)) - np.searchsorted(in_order, in_order) < count]


def search_tree(
    tree: CoverTree, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
    anchor_ids: np.ndarray, anchor_labels: np.ndarray, anchors: np.ndarray, windows: Windows, same_label: bool, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows in every window: the window's number, the row's id and its score.

    Rows count if their label equals the anchor's (``same_label``) or differs
    from it. An anchor never finds its own id.
    """
    reach = np.linalg.norm(anchors.astype(np.float64), axis=1) * np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0))
    kind = np.float64 if reach.max(initial=0) < EXACT / 2 else np.int64
    anchors, vectors = anchors.astype(kind), vectors.astype(kind)
    to_centre = angle(anchors.astype(np.float64) @ vectors[tree.centres].astype(np.float64).T / np.maximum(reach, 1)[:, None])
    floor = windows.low.copy()
    best = np.empty((0, 3), np.int64)  # window, score, id

    def promising(window: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs whose node may hold rows of the window, with the highest score possible there."""
        a = windows.anchor[window]
        middle, wide, slack = to_centre[a, node], tree.angles[node], SLACK * (1 + reach[a])
        top = reach[a] * np.cos(np.maximum(middle - wide, 0)) + slack
        bottom = reach[a] * np.cos(np.minimum(middle + wide, np.pi)) - slack
        keep = (top >= floor[window]) & (bottom <= windows.high[window])
        return window[keep], node[keep], top[keep]

    n = len(windows.anchor)
    open_window, open_node, open_top = promising(np.arange(n), np.zeros(n, np.int64))
    step = FIRST_NODES
    while len(open_window):
        now = _first_of([-open_top], open_window, step)
        step *= 2
        window, node = open_window[now], open_node[now]
        later = np.ones(len(open_window), bool)
        later[now] = False

        leaf = tree.children[node] == 0
        found = [best]
        for at in np.unique(node[leaf]):
            asking = window[leaf & (node == at)]
            rows = slice(tree.first[at], tree.last[at])
            a = windows.anchor[asking]
            scores = (anchors[a] @ vectors[rows].T).astype(np.int64)
            fits = (scores >= floor[asking, None]) & (scores <= windows.high[asking, None]) & (anchor_ids[a, None] != ids[rows])
            fits &= (anchor_labels[a, None] == labels[rows]) == same_label
            i, j = np.nonzero(fits)
            found.append(np.column_stack([asking[i], scores[i, j], ids[rows][j]]))
        if sum(map(len, found[1:])):
            best = np.concatenate(found)
            best = best[_first_of([-best[:, 1], best[:, 2]], best[:, 0], k)]
            counts = np.bincount(best[:, 0], minlength=n)
            full = np.flatnonzero(counts == k)
            floor[full] = np.maximum(floor[full], best[np.cumsum(counts)[full] - 1, 1])

        inner, count = node[~leaf], tree.children[node[~leaf]]
        below = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(tree.child[inner], count)
        parts = promising(np.repeat(window[~leaf], count), below), promising(open_window[later], open_node[later])
        open_window, open_node, open_top = (np.concatenate(x) for x in zip(*parts))
    return best[:, 0], best[:, 2], best[:, 1]


def _trees(valid: DataFrame, width: int) -> tuple[DataFrame, list[int]]:
    """Cover trees over all rows, one per row of the result, and the first tree of every cell."""
    sizes = dict(valid.groupBy(_cell(F.col("label")).alias("cell")).count().collect())
    per_cell = [-(-sizes.get(cell, 0) // TREE_ROWS) for cell in range(CELLS)]
    starts = [sum(per_cell[:cell]) for cell in range(CELLS + 1)]
    cell = _cell(F.col("label"))
    number = _at(starts, cell) + F.pmod(F.xxhash64("id", "vector"), _at(per_cell, cell))

    def build(rows: pa.Table) -> pa.Table:
        vectors = as_matrix(rows["vector"], width)
        order, tree = build_tree(on_sphere(vectors))
        columns = {
            "ids": rows["id"].to_numpy()[order], "labels": rows["label"].to_numpy()[order], "vectors": list(vectors[order]), "centres": tree.centres,
            "angles": tree.angles, "first": tree.first, "last": tree.last, "child": tree.child, "children": tree.children,
        }
        return pa.table({"tree": rows["tree"][:1], **{k: [v] for k, v in columns.items()}})

    built = valid.select(number.cast("int").alias("tree"), "id", "label", "vector").groupBy("tree").applyInArrow(build, f"tree int, {_TREE}")
    return store(built, "cover-trees"), starts


def _cell(label: Column) -> Column:
    return F.pmod(F.xxhash64(label), F.lit(CELLS)).cast("int")


def _at(values: list[int], place: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), place)


def _search(anchors: DataFrame, trees: DataFrame, starts: list[int], width: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for every window of every anchor, over all trees.

    ``anchors`` holds ``id``, ``label``, ``vector`` and ``windows``. They meet
    the trees in groups of about ``ANCHOR_ROWS``.
    """
    groups = max(1, -(-anchors.count() // ANCHOR_ROWS))
    cell = _cell(F.col("label"))
    first, last = (_at(starts, cell), _at(starts, cell + 1) - 1) if same_label else (F.lit(0), F.lit(starts[-1] - 1))
    asking = anchors.select(
        F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("anchors"), F.explode(F.sequence(first, last)).alias("tree"), "id", "label", "vector", "windows"
    )
    asked = trees.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("anchors"), "*")

    def search(asking: pa.Table, asked: pa.Table) -> pa.Table:
        found = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "id", "score")}
        if len(asking) and len(asked):
            row = {name: asked[name].combine_chunks().flatten() for name in asked.schema.names[2:]}
            tree = CoverTree(*[row[name].to_numpy() for name in ("centres", "angles", "first", "last", "child", "children")])
            listed = asking["windows"].combine_chunks()
            parts = dict(zip(("positive_id", "positive_score", "low", "high"), (f.to_numpy(zero_copy_only=False) for f in listed.flatten().flatten())))
            anchor = np.repeat(np.arange(len(asking)), np.diff(listed.offsets.to_numpy()))
            ids = asking["id"].to_numpy()
            window, id_, score = search_tree(
                tree, row["ids"].to_numpy(), row["labels"].to_numpy(), as_matrix(row["vectors"], width), ids, asking["label"].to_numpy(),
                as_matrix(asking["vector"], width), Windows(anchor, parts["low"], parts["high"]), same_label, k,
            )
            found = {"anchor_id": ids[anchor[window]], "positive_id": parts["positive_id"][window], "positive_score": parts["positive_score"][window], "id": id_, "score": score}
        return pa.table({name: pa.array(v, pa.int64()) for name, v in found.items()})

    keys = ["anchors", "tree"]
    found = asking.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _window(positive_id: Column, positive_score: Column, low: Column, high: Column) -> Column:
    named = {"positive_id": positive_id, "positive_score": positive_score, "low": low, "high": high}
    return F.struct(*[c.cast("long").alias(name) for name, c in named.items()])


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int, negatives: int, least_percent: int, scale: float, id_column: str, vector_column: str, label_column: str
) -> DataFrame:
    """For every anchor and each of its ``positives`` nearest rows of the same label, ``negatives`` rows of other labels.

    Components first become ``floor(scale * x)``, and scores are integer inner
    products with the anchor. A negative scores at least ``least_percent`` % of
    the positive and at most as much as it. Higher scores come first, ties by
    the smaller id. Result: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; fewer rows where
    fewer fit, none for positives that score below zero.

    Rows whose id, label, vector or a component is null or not finite take no
    part; shorter vectors count as if filled up with zeros. Of rows that share
    an id, the one with the greatest label and vector counts. Other columns are
    ignored, and an empty table gives an empty one.
    """
    x = quantized(F.col(vector_column), scale)
    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), x.alias("vector"), is_anchor.alias("asks"))
    row = F.max(F.struct("label", "vector", "asks")).alias("row")
    valid = cut_lineage(chosen.dropna(subset=["id", "label", "vector"]).groupBy("id").agg(row).select("id", "row.*"))
    width = max(1, components(valid))
    # One more than can be returned, as an anchor skips itself.
    copy = F.row_number().over(Window.partitionBy("label", "vector").orderBy("id"))
    candidates = valid.drop("asks").withColumn("copy", copy).filter(F.col("copy") <= max(positives, negatives) + 1).drop("copy")
    trees, starts = _trees(cut_lineage(candidates), width)
    anchors = valid.filter("asks").drop("asks")

    anywhere = F.array(_window(F.lit(-1), F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    near = _search(anchors.withColumn("windows", anywhere), trees, starts, width, True, positives)
    best = F.col("score")
    # Rounded up: the least whole score that is at least so many percent.
    least = F.expr(f"(score * {least_percent} + 99) div 100")
    windows = near.filter(best >= 0).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(_window(F.col("id"), best, least, best)).alias("windows"))
    hard = _search(cut_lineage(anchors.join(windows, "id")), trees, starts, width, False, negatives)
    return hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
