"""Near-duplicate embeddings: every pair of vectors by cosine, in tiles.

Vectors are turned onto the principal axes of the whole table, which keeps their products.
The first coordinate orders them: vectors farther apart there than the threshold allows are
in tiles that never meet. Tiles that do meet are compared on the leading axes first; the
rest of a product is at most the product of the rests' norms, so most pairs end there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.graph import link_components
from fleetloom.operators.scratch import write_scratch
from fleetloom.session import read_table

#: A tile has about so many vectors, and is compared so many rows at a time.
TILE_ROWS, STRIP_ROWS = 8192, 1024
#: Share of the axes that are compared first.
LEADING = 4


def _units(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of outer products, by length of the vectors."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        table = pa.table(batch)
        for n in np.unique(table["size"].to_numpy()):
            x = _units(table.filter(pa.compute.equal(table["size"], int(n)))["embedding"].combine_chunks())
            sums[int(n)] = sums.get(int(n), 0) + x.T @ x
    if sums:
        yield pa.record_batch({"size": pa.array(sums, pa.int32()), "moment": pa.array([list(m.ravel()) for m in sums.values()])})


def _first_coordinate(batches: Iterator[pa.RecordBatch], axes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table(batch)
        for n in np.unique(table["size"].to_numpy()):
            part = table.filter(pa.compute.equal(table["size"], int(n))).combine_chunks()
            first = _units(part["embedding"].combine_chunks()) @ axes[int(n)][:, 0]
            yield from part.append_column("first", pa.array(first)).to_batches()


def _spanning(linked: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Rows and columns of each connected part of a matrix of links, and its first row."""
    parts, left = [], linked.any(1)
    while left.any():
        start = int(np.argmax(left))
        rows, columns = np.zeros(len(linked), bool), np.zeros(linked.shape[1], bool)
        new = np.array([start])
        while len(new):
            rows[new] = True
            fresh = np.flatnonzero(linked[new].any(0) & ~columns)
            columns[fresh] = True
            new = np.flatnonzero(linked[:, fresh].any(1) & ~rows)
        left &= ~rows
        parts.append((np.flatnonzero(rows), np.flatnonzero(columns), start))
    return parts


def compare_tiles(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Strips of links between unit vectors: rows of ``a``, rows of ``b``, and a boolean matrix."""
    lead = max(1, a.shape[1] // LEADING)
    ta, tb = a @ axes, b @ axes
    rest_a, rest_b = (np.sqrt((t[:, lead:] ** 2).sum(1)) for t in (ta, tb))
    for top in range(0, len(a), STRIP_ROWS):
        strip = slice(top, top + STRIP_ROWS)
        most = ta[strip, :lead] @ tb[:, :lead].T
        most += np.outer(rest_a[strip], rest_b)
        alive = most >= threshold - 1e-9
        rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        if len(rows):
            yield rows + top, columns, (a[rows + top] @ b[columns].T >= threshold) & alive[np.ix_(rows, columns)]


def _link(tiles: pa.Table, axes: dict[int, np.ndarray], threshold: float) -> pa.Table:
    tile, row = tiles["tile"].to_numpy(), tiles["row"].to_numpy()
    units = _units(tiles["embedding"].combine_chunks())
    first = tile == tile.min()
    second = ~first if not first.all() else first
    ids_a, ids_b = row[first], row[second]
    counts = dict.fromkeys(row.tolist(), 0)
    out: list[pd.DataFrame] = []
    for rows, columns, linked in compare_tiles(units[first], units[second], axes[units.shape[1]], threshold):
        left, right = ids_a[rows], ids_b[columns]
        linked &= left[:, None] != right[None, :]
        out.append(pd.DataFrame({"row": left, "n_links": linked.sum(1), "other": left}))
        if second is not first:
            out.append(pd.DataFrame({"row": right, "n_links": linked.sum(0), "other": right}))
        for r, c, start in _spanning(linked):
            members = np.concatenate([left[r], right[c]])
            out.append(pd.DataFrame({"row": members, "n_links": 0, "other": left[start]}))
    found = pd.concat(out) if out else pd.DataFrame({"row": [], "n_links": [], "other": []})
    found = found[(found["n_links"] > 0) | (found["row"] != found["other"])].astype("int64")
    return pa.Table.from_pandas(found.groupby(["row", "other"], as_index=False)["n_links"].sum()[["row", "n_links", "other"]], preserve_index=False)


def link_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Links between all vectors whose cosine reaches ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (least id reachable, its own included) and ``kept`` (whether that is
    its own). Vectors that are null, empty or zero, or hold null or non-finite values,
    link with nothing, and so do vectors of different lengths. Rows that repeat an id are
    compared like any others. Other columns are not read.
    """
    v = F.col(vector_column).cast("array<double>")
    sound = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.when(sound, F.col(vector_column)).alias("embedding"), F.monotonically_increasing_id().alias("row"))
    rows = write_scratch(rows, "vectors")
    whole = rows.where("embedding IS NOT NULL").select("row", "embedding", F.size("embedding").alias("size"))
    axes = {}
    moments = whole.mapInArrow(_moments, "size int, moment array<double>").select("size", F.posexplode("moment").alias("at", "m"))
    # One matrix for each length of vectors; its size depends on the length alone.
    for r in moments.groupBy("size", "at").agg(F.sum("m").alias("m")).groupBy("size").agg(F.sort_array(F.collect_list(F.struct("at", "m"))).alias("m")).collect():
        values, turned = np.linalg.eigh(np.array([x["m"] for x in r["m"]]).reshape(r["size"], r["size"]))
        axes[r["size"]] = turned[:, np.argsort(-values)]

    # Linked unit vectors differ by at most this much in any coordinate.
    reach = max(float(np.sqrt(2 - 2 * threshold)), 1e-6) * (1 + 1e-9)
    schema = whole.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ") + ", first double"
    placed = whole.mapInArrow(lambda b: _first_coordinate(b, axes), schema).withColumn("band", F.floor(F.col("first") / reach)).drop("first")
    placed = write_scratch(placed, "placed")
    bands = placed.groupBy("size", "band").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    bands = write_scratch(bands, "bands")
    near = bands.alias("a").join(bands.alias("b"), F.expr("a.size = b.size AND b.band BETWEEN a.band - 1 AND a.band + 1"))
    near = near.groupBy("a.size", "a.band", "a.tiles").agg(F.collect_list(F.struct("b.band", "b.tiles")).alias("near"))
    tile = F.struct("band", F.pmod(F.xxhash64("row"), "tiles").alias("part"))
    meets = F.explode(F.expr("flatten(transform(near, n -> transform(sequence(0L, n.tiles - 1), p -> struct(n.band AS band, p AS part))))"))
    sent = placed.join(near, ["size", "band"]).select("row", "embedding", "size", tile.alias("own"), meets.alias("met"))
    sent = sent.select("row", "embedding", "size", F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b"), (F.col("own") > F.col("met")).cast("int").alias("tile"))
    links = sent.groupBy("size", "a", "b").applyInArrow(lambda t: _link(t, axes, threshold), "row long, n_links long, other long")
    links = write_scratch(links, "vector-links")

    counts = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    groups = link_components(links.select(F.col("row").alias("src"), F.col("other").alias("dst"))).withColumnRenamed("node", "row")
    found = write_scratch(rows.select("vec_id", "row").join(counts, "row", "left").join(groups, "row", "left").withColumn("component", F.coalesce("component", "row")), "grouped")
    least = write_scratch(found.groupBy("component").agg(F.min("vec_id").alias("component_id")), "least")
    return found.join(least, "component").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups among all embeddings."""
    return link_embeddings(read_table(spark, base_dir, "embeddings"))
