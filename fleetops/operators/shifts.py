"""Find the moments at which a series moves to a lasting higher or lower level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIDE = 10  # values compared on each side of a moment
CLEAR = 80  # of the SIDE * SIDE pairs, how many more must rise than fall, or fall than rise
PART = 5000  # consecutive samples that are kept together
RUN = {"start": "int64", "end": "int64", "sign": "int32", "position": "int64", "score": "int32", "level_before": "float64",
       "level_after": "float64"}


def runs_of(rows: pa.Table, series: Sequence[str]) -> pa.Table:
    """Longest runs of moments with a clear score of the same sign, with the best moment of each.

    ``rows`` are sorted by series, part and position; a moment counts if all values it looks at are of one part.
    """
    codes = [rows[c].combine_chunks().dictionary_encode("encode").indices.to_numpy() for c in (*series, "part")]
    group = np.cumsum(np.any([np.diff(c, prepend=c[0]) != 0 for c in codes], axis=0))
    around = np.lib.stride_tricks.sliding_window_view(rows["value"].to_numpy(), 2 * SIDE)
    before, after = around[:, :SIDE], around[:, SIDE:]
    # Pairs are compared by column, so that each comparison runs over all moments.
    score = np.zeros(len(around), np.int16)
    for old in before.T:
        for new in after.T:
            score += new > old
            score -= new < old
    sign = np.where((np.abs(score) >= CLEAR) & (group[2 * SIDE - 1:] == group[:len(around)]), np.sign(score), 0)
    starts = np.flatnonzero(np.diff(sign, prepend=0))
    ends = np.append(starts[1:], len(sign))
    starts, ends = starts[sign[starts] != 0], ends[:len(starts)][sign[starts] != 0]
    best = np.array([a + int(np.argmax(np.abs(score[a:b]))) for a, b in zip(starts, ends)], int)
    level = lambda side: np.sort(side[best], axis=1)[:, (SIDE - 1) // 2]
    position = rows["position"].to_numpy()[SIDE:]
    found = {"start": position[starts], "end": position[ends - 1], "sign": sign[starts], "position": position[best],
             "score": score[best], "level_before": level(before), "level_after": level(after)}
    out = rows.select(series).take(pa.array(best + SIDE))
    for name, of in found.items():
        out = out.append_column(name, pa.array(of.astype(RUN[name])))
    return out


def numbered_samples(samples: DataFrame, series: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each sample's ``position`` in its series, counted within hours and carried from hour to hour."""
    hour = F.floor(F.unix_seconds(order[0]) / 3600)
    cut = samples.withColumn("_hour", hour)
    same = Window.partitionBy(*series, "_hour").orderBy(*order)
    sizes = cut.groupBy(*series, "_hour").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*series).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*series, "_hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return cut.withColumn("_row", F.row_number().over(same)).join(offsets, [*series, "_hour"]) \
        .withColumn("position", F.col("_offset") + F.col("_row") - 1).drop("_hour", "_row", "_offset")


def level_shifts(samples: DataFrame, series: Sequence[str], value: str) -> DataFrame:
    """One row per shift in numbered samples: ``series``, position, score, level_before and level_after.

    A moment's score compares the ten values before it with the ten that begin with it: pairs that rise minus
    pairs that fall.  A shift is a longest run of clear scores of one sign, and its row is the best of them, the earliest if
    tied.  A series is scored in parts, each with the neighbouring values it needs, and runs that reach over the
    edge of a part or batch are joined afterwards, so no task holds a whole series.
    """
    series = list(series)
    # A part also takes the samples that its first and last moments look at.
    part = lambda shift: F.floor((F.col("position") + shift) / PART)
    dealt = samples.select(*series, "position", F.col(value).alias("value"),
                           F.explode(F.array_distinct(F.array(part(0), part(SIDE), part(1 - SIDE)))).alias("part"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            rows = new if rows is None else pa.concat_tables([rows, new])
            if len(rows) >= 2 * SIDE:
                yield from runs_of(rows, series).to_batches()
                rows = rows.slice(len(rows) - 2 * SIDE + 1)

    # Most series are short, so a task reads all its parts as one sorted stream instead of one call for each.
    sorted_parts = dealt.repartition(*series, "part").sortWithinPartitions(*series, "part", "position")
    types = {"int64": "long", "int32": "int", "float64": "double"}
    names = [f"{f.name} {f.dataType.simpleString()}" for f in samples.select(*series).schema]
    runs = sorted_parts.mapInArrow(scored, ", ".join(names + [f"{n} {types[t]}" for n, t in RUN.items()]))
    ordered = Window.partitionBy(*series).orderBy("start")
    joins = (F.lag("end").over(ordered) + 1 == F.col("start")) & (F.lag("sign").over(ordered) == F.col("sign"))
    whole = runs.withColumn("_new", F.when(joins, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(ordered))
    best = F.max_by(F.struct("position", "score", "level_before", "level_after"), F.struct(F.abs("score"), -F.col("position")))
    return whole.groupBy(*series, "_run").agg(best.alias("_b")).select(*series, "_b.*")
