"""Nearest stations and ordinary kriging of residuals onto the grid.

Places instead of rows
----------------------
A round has several station rows at each place: a radio's ten-minute estimates,
and those of other radios on the mast. Rows at one place have equal distances to
everything else, so kriging gives them equal weights. A cell's k nearest rows are
therefore found among places, and its equations have one unknown per place with
m rows: the weight along the unit vector over these rows. The estimate is that
of the equations with all k rows, also where those are singular and the solution
of least norm counts.

Tasks
-----
Each task gets the station rows of some consecutive rounds, or, if there are few
rounds, takes one of several blocks of one round's tiles. The inside cells of all
tiles are broadcast once per job; the settings bound their number. For a tile with
centre C and half-diagonal h, whose k-th nearest row lies at r, every cell's k
nearest rows lie within r + 2h of C, so only those places are compared with its
cells. Radios stay where they are, so a cell's nearest places are listed once for
all rounds of a task, and a round takes its rows along that list. Of rows at the
same distance the first by (ip, time) are taken; cells where that matters, or whose
list is too short, are searched round by round. Cells that share a neighbour set
share the kriging matrix, so each distinct set is solved once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linktherm.settings import NEIGHBOURS, ROUND_SECONDS

ROUND_BLOCKS = 8  # most tasks over which one round is spread
ROUNDS_AT_ONCE = 16  # most rounds for which one task lists the cells' nearest places
STATION_ROWS = 500_000  # about as many station rows at most are in a task that takes several rounds
DISTANCES = 4_000_000  # cell-to-station distances held at a time


#: Rise of each variogram model from 0 over h = distance / range, towards 1 or, if linear, on and on; hole-effect goes above
#: 1 on its way.
SHAPES = {
    "spherical": lambda h: (h := np.minimum(h, 1.0)) * (1.5 - 0.5 * h * h),
    "exponential": lambda h: 1 - np.exp(-3 * h),
    "gaussian": lambda h: 1 - np.exp(-(7 * h / 4) ** 2),
    "hole-effect": lambda h: 1 - (1 - 3 * h) * np.exp(-3 * h),
    "linear": lambda h: h,
}


def rise(model: str, d: np.ndarray, reach: np.ndarray | float) -> np.ndarray:
    """What a variogram adds to its nugget at distance ``d``, per unit of psill; for the power model ``reach`` is the exponent."""
    return d ** reach if model == "power" else SHAPES[model](d / reach)


@dataclass(frozen=True)
class Variogram:
    """gamma(d) = nugget + psill * shape(d / range); without a range it is nugget + psill throughout.

    The power model is nugget + psill * d ** range_m.
    """

    nugget: float
    psill: float
    range_m: float
    model: str = "spherical"

    def gamma(self, d: np.ndarray) -> np.ndarray:
        if self.range_m <= 0:
            return np.full_like(d, self.nugget + self.psill, dtype=np.float64)
        return self.nugget + self.psill * rise(self.model, d, self.range_m)


def per_round(rows: DataFrame, split: bool = True) -> tuple[DataFrame, int]:
    """``rows`` with a ``block``, dealt over the cluster by round and block, and the number of blocks.

    One task takes a whole round, its station rows of one hour. If there are fewer rounds than the cluster has room for, each
    is worked on in several blocks, which all get the round's rows; without ``split`` there is always one.
    """
    room = rows.sparkSession.sparkContext.defaultParallelism
    blocks = min(ROUND_BLOCKS, -(-2 * room // max(1, rows.select("round_end").distinct().count()))) if split else 1
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))) if blocks > 1 else F.lit(0))
    # few bytes, much work: spread them whatever their size
    return rows.repartition(8 * room, "round_end", "block"), blocks


def rounds_together(rows: DataFrame) -> tuple[DataFrame, int]:
    """As :func:`per_round`, with a ``bundle`` of consecutive rounds for each task if there are many."""
    room = rows.sparkSession.sparkContext.defaultParallelism
    rounds, count = rows.agg(F.count_distinct("round_end"), F.count(F.lit(1))).first()
    size = min(ROUNDS_AT_ONCE, rounds // (3 * room), STATION_ROWS * rounds // max(1, count))
    if size <= 1:
        rows, blocks = per_round(rows)
        return rows.withColumn("bundle", F.unix_seconds("round_end")), blocks
    bundle = F.floor(F.unix_seconds("round_end") / (size * ROUND_SECONDS))
    return rows.withColumns({"bundle": bundle, "block": F.lit(0)}).repartition(8 * room, "bundle", "block"), 1


# -- task side ----------------------------------------------------------------------

def nearest_order(dist: np.ndarray, k: int) -> np.ndarray:
    """Column indices of the k nearest columns per row, ties broken by column order.

    Columns are pre-sorted by the tie-break key, so among columns at the
    k-th distance the first ones win. No sort: every column nearer than the
    k-th distance is taken, then the needed number of columns at exactly that
    distance in column order. Indices come back in column order.
    """
    m, n = dist.shape
    if k >= n:
        return np.tile(np.arange(n), (m, 1))
    kth = np.partition(dist, k - 1, axis=1)[:, k - 1:k]
    less = dist < kth
    eq = dist == kth
    need = k - less.sum(axis=1, keepdims=True)
    chosen = less | (eq & (np.cumsum(eq, axis=1) <= need))
    return np.nonzero(chosen)[1].reshape(m, k)


_HASH_WEIGHTS = np.random.default_rng(20240607).integers(1, 2 ** 62, size=4096, dtype=np.int64)


def distinct_rows(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct rows, index of each row's distinct row) of an integer matrix.

    Rows are keyed by a 64-bit linear hash (wrapping arithmetic), which is
    much faster than sorting whole rows; the grouping is then verified and,
    on the rare collision, recomputed exactly.
    """
    m, k = sets.shape
    if k > _HASH_WEIGHTS.size:
        uniq, inv = np.unique(sets, axis=0, return_inverse=True)
        return uniq, inv.reshape(-1)
    with np.errstate(over="ignore"):
        key = (sets.astype(np.int64) * _HASH_WEIGHTS[:k]).sum(axis=1)
    _, first, inv = np.unique(key, return_index=True, return_inverse=True)
    uniq = sets[first]
    if not np.array_equal(uniq[inv], sets):
        uniq, inv = np.unique(sets, axis=0, return_inverse=True)
    return uniq, inv.reshape(-1)


def solve_kriging(sx: np.ndarray, sy: np.ndarray, values: np.ndarray, cx: np.ndarray, cy: np.ndarray,
                  neighbours: np.ndarray, vg: Variogram) -> np.ndarray:
    """Ordinary kriging estimates at cells (cx, cy) from their neighbour index sets.

    ``neighbours`` is (cells, k). The kriging matrix A = [G 1; 1' 0] is
    symmetric, so a cell's estimate v' w with A w = [g0; 1] equals z' [g0; 1]
    with A z = [v; 0]: one solve per distinct neighbour set, whatever the
    number of its cells. All sets are solved in one stacked call; what is still
    singular takes the pseudo-inverse, which gives the minimum-norm solution.
    """
    m, k = neighbours.shape
    sets = np.sort(neighbours, axis=1)
    uniq, inv = distinct_rows(sets)
    u = uniq.shape[0]
    px, py = sx[uniq], sy[uniq]
    d = np.hypot(px[:, :, None] - px[:, None, :], py[:, :, None] - py[:, None, :])
    a = np.ones((u, k + 1, k + 1))
    a[:, :k, :k] = vg.gamma(d)
    diag = np.arange(k)
    a[:, diag, diag] = 0.0
    a[:, k, k] = 0.0
    y = np.zeros((u, k + 1))
    y[:, :k] = values[uniq]
    # Without a nugget, rows at one place have equal equations. Of the solutions the one with the least norm gives them
    # equal weights, so each later row's equation becomes "my weight is the first one's", with 0 on the right side.
    first = (d == 0).argmax(axis=2)
    repeat = (first < diag) & (vg.gamma(np.zeros(1))[0] <= 0)
    full = a
    if repeat.any():
        a = a.copy()
        of, row = np.nonzero(repeat)
        a[of, row] = 0.0
        a[of, row, row] = 1.0
        a[of, row, first[of, row]] = -1.0
    try:
        z = np.linalg.solve(a.transpose(0, 2, 1), y[:, :, None])[:, :, 0]
        z[:, :k][repeat] = 0.0
    except np.linalg.LinAlgError:
        z = np.full_like(y, np.nan)
    bad = ~np.isfinite(z).all(axis=1) | (np.abs(z).max(axis=1) > 1e12)
    if bad.any():
        inverse = np.linalg.pinv(full[bad], rcond=(k + 1) * np.finfo(float).eps, hermitian=True)
        z[bad] = (inverse @ y[bad, :, None])[:, :, 0]
    st = uniq[inv]
    d0 = np.hypot(cx[:, None] - sx[st], cy[:, None] - sy[st])
    g0 = vg.gamma(d0)
    g0[d0 < 1e-10] = 0.0
    zc = z[inv]
    return (zc[:, :k] * g0).sum(axis=1) + zc[:, k]


@dataclass(frozen=True)
class StationPlaces:
    """A round's station rows by place. The rows of a place lie side by side, in the order of (ip, time)."""

    x: np.ndarray
    y: np.ndarray
    rows: np.ndarray  # per place
    start: np.ndarray  # where a place's rows begin
    rank: np.ndarray  # each row's place in the round by (ip, time)
    totals: np.ndarray  # running sums over the rows, one line for each kriged value

    @classmethod
    def of(cls, pdf: pd.DataFrame, *values: str) -> StationPlaces:
        pdf = pdf.sort_values(["ip", "time"], kind="stable")
        at = pdf["x"].to_numpy(np.float64) + 1j * pdf["y"].to_numpy(np.float64)
        place, of, rows = np.unique(at, return_inverse=True, return_counts=True)
        rank = np.argsort(of, kind="stable")
        totals = np.zeros((len(values), len(pdf) + 1))
        for i, value in enumerate(values):
            totals[i, 1:] = np.cumsum(pdf[value].to_numpy(np.float64)[rank])
        return cls(place.real, place.imag, rows, np.cumsum(rows) - rows, rank, totals)

    def around(self, x: np.ndarray, y: np.ndarray, k: int) -> StationPlaces:
        """The places that can hold one of the ``k`` nearest rows of some point (x, y)."""
        cx, cy = x.mean(), y.mean()
        distance = np.hypot(self.x - cx, self.y - cy)
        order = np.argsort(distance)
        enough = min(int(np.searchsorted(np.cumsum(self.rows[order]), k)), order.size - 1)
        reach = distance[order[enough]] + 2 * np.hypot(x - cx, y - cy).max()
        near = np.flatnonzero(distance <= reach * (1 + 1e-9))
        return replace(self, x=self.x[near], y=self.y[near], rows=self.rows[near], start=self.start[near])

    def nearest(self, distance: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line of ``distance`` (points, places) the places of its k nearest rows, and how many rows of each.

        Places come by distance; those after the last one needed have 0 rows.
        """
        most = int(k.max())
        fewest = np.cumsum(np.sort(self.rows))  # any so many places have at least these rows
        width = min(int(np.searchsorted(fewest, most)) + 2, self.rows.size)
        near = np.argpartition(distance, width - 1, axis=1)[:, :width] if width < self.rows.size \
            else np.tile(np.arange(width), (len(distance), 1))
        d = np.take_along_axis(distance, near, axis=1)
        order = np.argsort(d, axis=1, kind="stable")
        near, d = np.take_along_axis(near, order, axis=1), np.take_along_axis(d, order, axis=1)
        rows = self.rows[near]
        taken = np.clip(k[:, None] - (np.cumsum(rows, axis=1) - rows), 0, rows)
        last = np.take_along_axis(d, (taken > 0).sum(axis=1)[:, None] - 1, axis=1)
        tied = np.flatnonzero(((d == last) & (taken < rows)).any(axis=1) & ((d == last).sum(axis=1) > 1))
        if tied.size:
            wide = max(width, min(most, self.rows.size))
            near, taken = (np.pad(v, ((0, 0), (0, wide - width))) for v in (near, taken))
            for p in tied:
                near[p], taken[p] = 0, 0
                closer, level = np.flatnonzero(distance[p] < last[p]), np.flatnonzero(distance[p] == last[p])
                need = int(k[p] - self.rows[closer].sum())
                of = np.repeat(level, self.rows[level])
                rank = np.concatenate([self.rank[self.start[q]:self.start[q] + self.rows[q]] for q in level])
                level, some = np.unique(of[np.argsort(rank)[:need]], return_counts=True)
                near[p, :closer.size + level.size] = np.concatenate([closer, level])
                taken[p, :closer.size + level.size] = np.concatenate([self.rows[closer], some])
        return near, taken

    def krige(self, x: np.ndarray, y: np.ndarray, near: np.ndarray, taken: np.ndarray, vg: Variogram,
              line: np.ndarray | None = None) -> np.ndarray:
        """Ordinary kriging estimates at (x, y), one line for each of the values, from ``taken`` rows of the places ``near``.

        As in :func:`solve_kriging`, one symmetric system per distinct neighbour set serves all of its points. ``line`` says
        which line of ``near`` and ``taken`` is a point's, if points share them.
        """
        order = np.argsort(np.where(taken > 0, near, self.rows.size), axis=1, kind="stable")
        width = int((taken > 0).sum(axis=1).max())
        near, taken = (np.take_along_axis(v, order, axis=1)[:, :width] for v in (near, taken))
        sets, of = distinct_rows(np.concatenate([np.where(taken > 0, near, 0), taken], axis=1))
        of = of if line is None else of[line]
        place, m = sets[:, :width], sets[:, width:]
        px, py, root = self.x[place], self.y[place], np.sqrt(m)
        a = np.zeros((len(sets), width + 1, width + 1))
        a[:, :width, :width] = vg.gamma(np.hypot(px[:, :, None] - px[:, None], py[:, :, None] - py[:, None])) \
            * root[:, :, None] * root[:, None]
        diag = np.arange(width)
        # a place that fills up the line gets the weight 0
        a[:, diag, diag] = np.where(m > 0, (m - 1) * vg.gamma(np.zeros(1))[0], 1.0)
        a[:, :width, width] = a[:, width, :width] = root
        v = np.zeros((len(sets), width + 1, len(self.totals)))
        start = self.start[place]
        v[:, :width] = np.moveaxis((self.totals[:, start + m] - self.totals[:, start]) / np.maximum(root, 1), 0, -1)
        try:
            z = np.linalg.solve(a, v)
        except np.linalg.LinAlgError:
            z = np.full_like(v, np.nan)
        bad = ~np.isfinite(z).all(axis=(1, 2)) | (np.abs(z).max(axis=(1, 2)) > 1e12)
        if bad.any():
            z[bad] = np.linalg.pinv(a[bad], rcond=(int(m.sum(axis=1).max()) + 1) * np.finfo(float).eps, hermitian=True) @ v[bad]
        distance = np.hypot(x[:, None] - px[of], y[:, None] - py[of])
        rise_to = vg.gamma(distance)
        rise_to[distance < 1e-10] = 0.0
        z = z[of]
        return np.einsum("pwv,pw->vp", z[:, :width], rise_to * root[of]) + z[:, width].T


KRIGE_SCHEMA = T.StructType([
    T.StructField("round_end", T.TimestampType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("residual", T.DoubleType()),
])

NEIGHBOUR_SCHEMA = T.StructType([
    T.StructField("round_end", T.TimestampType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("neighbours", T.IntegerType()),
    T.StructField("d1", T.DoubleType()),
    T.StructField("dk", T.DoubleType()),
])


@dataclass(frozen=True)
class CellLists:
    """The nearest places of some cells, by distance, among all places of several rounds."""

    cells: tuple[np.ndarray, ...]  # i, j, x, y, elevation
    tile: np.ndarray
    near: np.ndarray  # (cells, listed places)
    distance: np.ndarray
    whole: bool  # whether the lists have all places
    level: np.ndarray  # whether a cell has places at equal distances
    marks: np.ndarray  # two random numbers for each listed place, which tell neighbour sets apart

    @classmethod
    def of(cls, at: np.ndarray, tiles: list[tuple[np.ndarray, ...]], width: int) -> CellLists:
        every = StationPlaces(at.real, at.imag, np.ones(at.size, np.int64), np.arange(at.size), np.arange(at.size), np.zeros((0, 1)))
        lists, distances = [], []
        for _, _, x, y, _ in tiles:
            some = every.around(x, y, width)
            step = max(1, DISTANCES // some.x.size)
            for begin in range(0, x.size, step):
                d = np.hypot(x[begin:begin + step, None] - some.x, y[begin:begin + step, None] - some.y)
                near = np.argpartition(d, width - 1, axis=1)[:, :width]
                d = np.take_along_axis(d, near, axis=1)
                order = np.argsort(d, axis=1)
                lists.append(some.start[np.take_along_axis(near, order, axis=1)])
                distances.append(np.take_along_axis(d, order, axis=1))
        near, distance = np.concatenate(lists), np.concatenate(distances)
        marks = np.random.default_rng(20240607).integers(1, 2 ** 62, size=(2, at.size), dtype=np.int64)
        return cls(tuple(np.concatenate(c) for c in zip(*tiles)), np.repeat(np.arange(len(tiles)), [t[0].size for t in tiles]),
                   near, distance, width == at.size, (distance[:, 1:] == distance[:, :-1]).any(axis=1), marks[:, near])

    def result(self, at: np.ndarray, stations: StationPlaces, k: int, mode: str, vg: Variogram | None) -> tuple[np.ndarray, ...]:
        """Least and greatest distance of each cell's ``k`` nearest rows of one round, or its kriged value."""
        own = stations.x + 1j * stations.y  # ascending
        place = np.minimum(np.searchsorted(own, at), own.size - 1)
        rows = np.where(own[place] == at, stations.rows[place], 0)[self.near]
        before = np.cumsum(rows, axis=1) - rows
        taken = np.clip(k - before, 0, rows)
        alone = self.level if self.whole else self.level | (before[:, -1] < k)
        x, y = self.cells[2:4]
        if mode == "neighbours":
            some = taken > 0
            line = np.arange(x.size)
            last = some.shape[1] - 1 - some[:, ::-1].argmax(axis=1)
            found = self.distance[line, some.argmax(axis=1)], self.distance[line, last]
        else:
            key, check = (np.einsum("cp,cp->c", mark, taken) for mark in self.marks)
            _, first, line = np.unique(key, return_index=True, return_inverse=True)
            alone = alone | (check[first][line] != check)
            found = stations.krige(x, y, place[self.near[first]], taken[first], vg, line)[:1]
        found = tuple(np.array(v) for v in found)
        for tile in np.unique(self.tile[alone]):
            cells = np.flatnonzero(alone & (self.tile == tile))
            near = stations.around(x[cells], y[cells], k)
            for some in np.array_split(cells, -(-cells.size * near.x.size // DISTANCES)):
                distance = np.hypot(x[some, None] - near.x, y[some, None] - near.y)
                places, taken = near.nearest(distance, np.full(some.size, k))
                if mode == "neighbours":
                    found[0][some] = distance.min(axis=1)
                    found[1][some] = np.where(taken > 0, np.take_along_axis(distance, places, axis=1), 0.0).max(axis=1)
                else:
                    found[0][some] = near.krige(x[some], y[some], places, taken, vg)[0]
        return found


def _round_results(pdf: pd.DataFrame, tiles: dict, blocks: int, k: int, mode: str, model: str) -> list[pd.DataFrame]:
    """For each round in ``pdf`` the neighbour statistics, kriged residuals or map values of its block's inside cells."""
    own = [cells for number, cells in enumerate(tiles.values()) if number % blocks == pdf["block"].iloc[0]]
    at = np.unique(pdf["x"].to_numpy(np.float64) + 1j * pdf["y"].to_numpy(np.float64))
    rounds = [(part.iloc[0], StationPlaces.of(part, *([] if mode == "neighbours" else ["residual"])), min(k, len(part)))
              for _, part in pdf.groupby("round_end")]
    # twice as many places as hold k rows on average
    width = min(at.size, 2 * -(-k * at.size * len(rounds) // len(pdf)) + 2)
    found = [[] for _ in rounds]
    cells = np.cumsum([0] + [tile[0].size for tile in own]) * width // DISTANCES
    for part in np.unique(cells[:-1]):
        lists = CellLists.of(at, [tile for tile, of in zip(own, cells) if of == part], width)
        i, j, _, _, elevation = lists.cells
        for out, (head, stations, rows) in zip(found, rounds):
            if mode == "neighbours":
                d1, dk = lists.result(at, stations, rows, mode, None)
                out.append(pd.DataFrame({"i": i, "j": j, "neighbours": np.full(i.size, rows, dtype=np.int32), "d1": d1, "dk": dk}))
                continue
            vg = Variogram(float(head["nugget"]), float(head["psill"]), float(head["range_m"]), model)
            value, = lists.result(at, stations, rows, mode, vg)
            if mode == "map":
                height = np.where(np.isnan(elevation), float(head["fill_elevation"]), elevation)
                value = float(head["intercept"]) + float(head["slope"]) * height + value
            out.append(pd.DataFrame({"i": i, "j": j, "value": value}))
    for out, (head, _, _) in zip(found, rounds):
        for part in out:
            part.insert(0, "round_end", head["round_end"])
    return [pd.concat(out, ignore_index=True) for out in found if out]


def round_images(stations: DataFrame, cells, colours: list, nx: int, ny: int, k: int = NEIGHBOURS,
                 model: str = "spherical") -> DataFrame:
    """One PNG per round from trend plus kriged residual, with its colour scale and number of coloured cells.

    ``stations`` is as in :func:`krige_cells` and also carries the round's trend (slope, intercept, fill_elevation).
    Blocks of one round's tiles meet as packed arrays, nx * ny cells at most, where the image is drawn. The colour scale
    comes from the exact median of the round's surface, as :func:`linktherm.operators.maps.colour_scale` does.
    """
    from linktherm.operators.maps import ROUND_IMAGE_SCHEMA, draw_levels, levels_of, scale_of

    stations, blocks = rounds_together(stations)

    def krige(pdf: pd.DataFrame) -> pd.DataFrame:
        found = _round_results(pdf, cells.value, blocks, k, "map", model)
        return pd.DataFrame([(
            part["round_end"].iloc[0], part["i"].to_numpy(np.int32).tobytes(), part["j"].to_numpy(np.int32).tobytes(),
            part["value"].to_numpy().tobytes()) for part in found], columns=["round_end", "i", "j", "value"])

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        i, j = (np.frombuffer(b"".join(pdf[c]), dtype=np.int32) for c in ("i", "j"))
        value = np.frombuffer(b"".join(pdf["value"]), dtype=np.float64)
        level = levels_of(value, len(colours))
        vmin, vmax = scale_of(value) if (level >= 0).any() else (None, None)
        return pd.DataFrame({"round_end": [pdf["round_end"].iloc[0]], "width": [nx], "height": [ny], "vmin": [vmin],
                             "vmax": [vmax], "opaque_pixels": [int((level >= 0).sum())],
                             "png": [draw_levels(i, j, level, colours, nx, ny)]})

    groups = stations.groupBy("bundle", "block")
    if blocks == 1:
        def images(pdf: pd.DataFrame) -> pd.DataFrame:
            rounds = krige(pdf)
            return pd.concat([draw(rounds.iloc[[at]]) for at in range(len(rounds))]) if len(rounds) else pd.DataFrame(
                columns=["round_end", "width", "height", "vmin", "vmax", "opaque_pixels", "png"])
        return groups.applyInPandas(images, ROUND_IMAGE_SCHEMA)
    return groups.applyInPandas(krige, "round_end timestamp, i binary, j binary, value binary").groupBy("round_end") \
        .applyInPandas(draw, ROUND_IMAGE_SCHEMA)


def krige_cells(stations: DataFrame, cells, k: int = NEIGHBOURS, mode: str = "krige",
                model: str = "spherical") -> DataFrame:
    """Kriged residuals (or, with mode ``neighbours``, neighbour statistics) of every inside cell and round.

    ``stations`` carries round_end, ip, time, x, y, residual and the variogram (nugget, psill, range_m) of its round;
    ``cells`` is the broadcast grid, {tile: (i, j, x, y, elevation)}.
    """
    stations, blocks = rounds_together(stations)
    schema = NEIGHBOUR_SCHEMA if mode == "neighbours" else KRIGE_SCHEMA

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        found = _round_results(pdf, cells.value, blocks, k, mode, model)
        return pd.concat(found, ignore_index=True).rename(columns={"value": "residual"}) if found else pd.DataFrame(
            columns=schema.names)

    return stations.groupBy("bundle", "block").applyInPandas(run, schema)
