"""Validation of feed readings against each other and the stored table.

Population: feed readings with a meter and a read time that are not diverted as
late, plus the stored curated readings, which precede every feed row. Arrival
order is (rec_time, msg_time nulls first, raw_file, file_seqno, record_id), kept
in one sortable struct ``pos`` whose first field puts stored rows first.

Plan shape, chosen for skew:

* one exchange: feed population and stored rows are hash-partitioned by
  (meter_id, read_time), which clusters every later window; a meter id shared
  by many devices is spread over its read times;
* duplicates: the first valid arrival per duplicate key is a window ``min``
  over that key;
* versions: running windows per (family, meter, time) over the candidates,
  i.e. valid, non-duplicate rows and the stored row; the sequential
  "later message or receipt time wins" rule is decomposed into window
  expressions (see ``_lp_wins``), so no group is gathered into an array;
* collisions: running counts under windows that reuse the same partitioning,
  so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.window import Window, WindowSpec

from meterflow import config as C
from meterflow.functions import columns as X
from meterflow.operators import quality as Q

# Columns of a reading as the stored table keeps it, plus lineage we carry along.
READING_COLUMNS = (
    ("record_id", "bigint"),
    ("family", "string"),
    ("source", "string"),
    ("meter_id", "string"),
    ("fan_id", "string"),
    ("read_time", "timestamp_ntz"),
    ("rec_no", "int"),
    ("comment", "int"),
    ("interval", "int"),
    ("note", "int"),
    *[(m, "decimal(18,4)") for m in C.MEASURES],
    ("rt_count", "int"),
    ("msg_time", "timestamp_ntz"),
    ("rec_time", "timestamp_ntz"),
    ("raw_file", "string"),
    ("file_seqno", "int"),
    ("hist_mk", "int"),
    ("version", "int"),
)
DUP_KEY = ("meter_id", "read_time", "rec_key", "interval", "note")


def arrival_pos(turn: Column) -> Column:
    """Where a reading stands: stored rows come first (turn 0), then the feed (1) or one backfill order after another."""
    return F.struct(
        turn.cast("int").alias("turn"),
        F.col("rec_time"),
        F.col("msg_time"),
        F.col("raw_file"),
        F.col("file_seqno"),
        F.col("record_id"),
    )


def record_key() -> Column:
    """The record number: rec_no for LP, comment for LPI."""
    return F.when(F.col("family") == C.LPI, F.col("comment")).otherwise(F.col("rec_no"))


def stored_population(stored: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Stored rows in the common reading shape; always valid and never late. Their record id is null."""
    cols = []
    for name, typ in (("record_id", id_type), *READING_COLUMNS[1:]):
        if name == "family":
            cols.append(F.upper(F.col("read_group")).alias("family"))
        elif name in stored.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    df = stored.select(*cols)
    return df.select(
        "*",
        F.lit(False).alias("is_feed"),
        F.lit(True).alias("valid"),
        F.lit(None).cast("string").alias("reject_code"),
        record_key().alias("rec_key"),
        arrival_pos(F.lit(0)).alias("pos"),
    )


def classify_feed(feed: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    """Add reject code, lateness and population membership to typed feed rows.

    Rows of delivered files know their backfill order (``batch_mk``), and those of a backfill are never late."""
    return feed.select(
        "*",
        Q.reject_code(settings).alias("reject_code"),
        Q.is_late(settings, backfill="batch_mk" in feed.columns).alias("is_late"),
    ).select(
        "*",
        (F.col("meter_id").isNotNull() & F.col("read_time").isNotNull() & ~F.col("is_late")).alias("in_population"),
        F.col("reject_code").isNull().alias("valid"),
        record_key().alias("rec_key"),
        arrival_pos(F.col("order_no") if "order_no" in feed.columns else F.lit(1)).alias("pos"),
    )


def _later(a: Column, b: Column) -> Column:
    """a later than b; null is never later and nothing is later than null."""
    return F.coalesce(a > b, F.lit(False))


KEY = ("family", "meter_id", "read_time")


def _frame(last: int = Window.unboundedFollowing) -> WindowSpec:
    """Rows of one key in arrival order, up to a distance from the own row or to the last one.

    Frames that take the whole key are in this order too, so that they need no sort of their own."""
    return Window.partitionBy(*KEY).orderBy("pos").rowsBetween(Window.unboundedPreceding, last)


def _lp_wins(df: DataFrame) -> DataFrame:
    """``won`` for LP feed rows: the sequential rule "a later msg_time or rec_time
    than the current row wins", evaluated with windows over arrival order.

    Arrival order sorts feed rows by rec_time, then msg_time, nulls first, and
    "later" is false whenever either side is null. The winners then follow
    three phases, each a running window expression:

    1. The stored row is current. The first feed row that beats it, ``f1``,
       wins; earlier feed rows are stale. Without a stored row ``f1`` is the
       first feed row.
    2. While the current row has no rec_time only a later msg_time wins. The
       current msg_time is then the largest msg_time since ``f1``, so a row wins
       when its msg_time exceeds that running maximum. A current row without
       either time is never beaten. The phase ends at the first winner ``g``
       that has a rec_time.
    3. From ``r0`` (``f1`` if it has a rec_time, else ``g``) every row has a
       rec_time no smaller than the current one. The first row of each new
       rec_time wins; inside a rec_time a row wins when the group started with
       a msg_time and its own msg_time exceeds the previous row's.
    """
    # The stored row may share a rec_time with feed rows, but it starts no group of theirs.
    w_group = Window.partitionBy(*KEY, "rec_time", "is_feed").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    feed, msg, rec, pos = F.col("is_feed"), F.col("msg_time"), F.col("rec_time"), F.col("pos")
    stored = ~feed
    s_has = F.max(stored.cast("int")).over(_frame()) == 1
    s_msg = F.max(F.when(stored, msg)).over(_frame())
    s_rec = F.max(F.when(stored, rec)).over(_frame())
    beats_stored = feed & (~s_has | _later(msg, s_msg) | _later(rec, s_rec))
    grouped = df.select("*", F.first(msg).over(w_group).alias("_group_msg"))
    one = grouped.select(
        "*",
        F.min(F.when(beats_stored, F.struct(pos.alias("p"), rec.alias("r"), msg.alias("m")))).over(_frame()).alias("_f1"),
        F.lag(msg).over(Window.partitionBy(*KEY).orderBy("pos")).alias("_prev_msg"),
        (~F.lag(rec).over(Window.partitionBy(*KEY).orderBy("pos")).eqNullSafe(rec)).alias("_group_start"),
    )
    f1 = F.col("_f1")
    phase2 = f1.isNotNull() & f1["r"].isNull() & f1["m"].isNotNull()
    running_msg = F.max(F.when(pos >= f1["p"], msg)).over(_frame(last=-1))
    two = one.select("*", (phase2 & feed & (pos > f1["p"]) & _later(msg, running_msg)).alias("_win2"))
    g = F.min(F.when(F.col("_win2") & rec.isNotNull(), F.struct(pos.alias("p"), rec.alias("r"), msg.alias("m")))).over(_frame())
    three = two.select("*", F.when(f1.isNotNull() & f1["r"].isNotNull(), f1).otherwise(g).alias("_r0"), g.alias("_g"))
    r0, g = F.col("_r0"), F.col("_g")
    in_phase2 = F.col("_win2") & (g.isNull() | (pos <= g["p"]))
    win3 = F.when(rec.eqNullSafe(r0["r"]), r0["m"].isNotNull() & _later(msg, F.col("_prev_msg"))).otherwise(
        F.col("_group_start") | (F.col("_group_msg").isNotNull() & _later(msg, F.col("_prev_msg")))
    )
    in_phase3 = r0.isNotNull() & (pos > r0["p"]) & win3
    won = feed & (pos.eqNullSafe(f1["p"]) | in_phase2 | in_phase3)
    return three.select(*df.columns, F.coalesce(won, F.lit(False)).alias("_won_lp"))


def _lpi_wins(df: DataFrame) -> DataFrame:
    """``won`` for LPI feed rows: a strictly higher comment (null as 0) than the
    current row, which is always the highest comment seen before; the first
    row wins when nothing precedes it."""
    v = F.coalesce(F.col("comment"), F.lit(0))
    before = F.count(F.lit(1)).over(_frame(last=-1))
    won = F.col("is_feed") & ((before == 0) | (v > F.max(v).over(_frame(last=-1))))
    return df.select(*df.columns, F.coalesce(won, F.lit(False)).alias("_won_lpi"))


def version_candidates(candidates: DataFrame) -> DataFrame:
    """Version stored rows and candidate feed rows per (family, meter, time).

    Input rows carry the reading columns, ``is_feed`` and ``pos``. Output: the
    same rows with ``won`` (feed winners), ``version`` (winners and stored rows),
    ``is_current`` and ``is_superseded``.

    Everything is a window over (family, meter, time) in arrival order: one
    shuffle by that key, and a key shared by many devices is streamed through
    spillable window buffers instead of being gathered into one array.
    """
    # Both rules are evaluated on every row and the family picks one, so the
    # rows stay in one DataFrame under one partitioning (no split and union).
    both = _lpi_wins(_lp_wins(candidates))
    won = F.when(F.col("family") == C.LPI, F.col("_won_lpi")).otherwise(F.col("_won_lp"))
    flagged = both.select(*candidates.columns, won.alias("won"))
    stored = ~F.col("is_feed")
    base = F.when(F.max(stored.cast("int")).over(_frame()) == 1, F.max(F.when(stored, F.col("version"))).over(_frame())).otherwise(0)
    k = F.sum(F.col("won").cast("int")).over(_frame(last=0))
    total = F.sum(F.col("won").cast("int")).over(_frame())
    counted = flagged.select(
        "*", base.alias("_base"), k.alias("_k"), total.alias("_total")
    )
    version = F.when(F.col("won"), F.col("_base") + F.col("_k")).when(stored, F.col("version"))
    cols = [c for c in candidates.columns if c != "pos"]
    return counted.select(
        "pos",
        *[version.cast("int").alias("version") if c == "version" else F.col(c) for c in cols],
        "won",
        ((stored & (F.col("_total") == 0)) | (F.col("won") & (F.col("_k") == F.col("_total")))).alias("is_current"),
        ((stored & (F.col("_total") > 0)) | (F.col("won") & (F.col("_k") < F.col("_total")))).alias("is_superseded"),
    )


def find_collisions(versioned: DataFrame) -> DataFrame:
    """Flag LP feed rows where an earlier accepted row of the same meter and time
    differs in both rec_no and del_kwh (null-safe), and number them per key.

    Counting trick: earlier rows that differ in both = all earlier rows - those
    equal in rec_no - those equal in del_kwh + those equal in both. The windows
    cluster on (meter, time) plus extra keys, which the fold's partitioning
    already satisfies.
    """

    def earlier(extra):
        w = Window.partitionBy(*KEY, *extra).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
        return F.count(F.lit(1)).over(w)

    n = earlier([]) - earlier(["rec_no"]) - earlier(["del_kwh"]) + earlier(["rec_no", "del_kwh"])
    flagged = versioned.withColumn(
        "collision", F.col("is_feed") & (F.col("family") == C.LP) & (n > 0)
    )
    return flagged.withColumn(
        "data_no",
        F.when(F.col("collision"), F.sum(F.col("collision").cast("int")).over(_frame(last=0)).cast("int")),
    )


DECISION_COLUMNS = ("outcome", "version", "collision", "data_no", "is_current", "is_superseded")
VERSION_COLUMNS = (
    "pos",
    *[n for n, _ in READING_COLUMNS if n != "version"],
    "is_feed",
    "version",
    "won",
    "is_current",
    "is_superseded",
    "collision",
    "data_no",
)


#: Columns that the validation looks at.
DECIDING = (
    "record_id", "family", "meter_id", "read_time", "rec_no", "comment", "interval", "note", "del_kwh", "msg_time", "rec_time",
    "version", "is_feed", "valid", "rec_key", "pos",
)
CARRIED = "_carried"


def carry(rows: DataFrame) -> DataFrame:
    """Put the columns that decide nothing into one: every sort and window copies its rows column by column.

    Lists stay apart. Spark drops fields of the one column that no later step reads, but with a list of
    structs among them it would take all of them out again."""
    carried = [f.name for f in rows.schema if f.name not in DECIDING and not isinstance(f.dataType, ArrayType)]
    return rows.select(*[c for c in rows.columns if c not in carried], F.struct(*carried).alias(CARRIED))


def spread_out(rows: DataFrame) -> DataFrame:
    """The rows with the columns that :func:`carry` put into one."""
    return rows.select(*[c for c in rows.columns if c != CARRIED], f"{CARRIED}.*")


#: Rows that one task of the validation sorts, about. It holds several sorted copies of them at a time.
TASK_ROWS = 100_000


def dealt(rows: DataFrame, count: int | None) -> DataFrame:
    """Rows of one meter and time in one partition, with about TASK_ROWS in each when their ``count`` is known.

    Left to itself Spark joins partitions up to a size in bytes as shuffled, many times more rows than that."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = -(-(count or 0) // TASK_ROWS)
    return rows.repartition(*([parts] if parts > cores else []), "meter_id", "read_time")


def validate(feed: DataFrame, stored: DataFrame, settings: C.Settings = C.DEFAULT, count: int | None = None) -> dict:
    """Run the whole validation over typed feed rows and the stored table.

    Feed rows of the population and stored rows are hash-partitioned once by
    (meter_id, read_time). Every later step clusters on a superset of that key:
    the duplicate test (a window over the duplicate key), versioning and
    collisions (windows over family, meter and time). So the whole validation
    is one exchange of the population, and each row carries its own columns
    to its decision, with no join back on the record id. ``count`` is the number
    of rows of both tables, if known; it sets the number of partitions.

    Returns a dict of DataFrames:
      ``outcomes``: one row per feed record with the typed columns, family,
      outcome, version, collision, data_no, is_current and is_superseded;
      ``versions``: stored rows and candidates after versioning, with is_current /
      is_superseded (record_id null for stored rows);
      ``every``: the rows of both in one table, for jobs that store them: see :func:`outcomes_in`
      and :func:`versions_in`;
      ``classified``, ``dup_flags``: the typed feed and the duplicate flags.
    """
    classified = classify_feed(feed, settings)
    stored_pop = stored_population(stored, feed.schema["record_id"].dataType.simpleString())
    pop = classified.where("in_population").select("*", F.lit(True).alias("is_feed"))
    both = dealt(carry(pop.unionByName(stored_pop, allowMissingColumns=True)), count)

    first_valid = F.min(F.when(F.col("valid"), F.col("pos"))).over(Window.partitionBy(*DUP_KEY))
    flagged = both.select("*", F.coalesce(first_valid < F.col("pos"), F.lit(False)).alias("is_duplicate"))
    feed_flagged = spread_out(flagged.where("is_feed"))

    candidates = flagged.where(~F.col("is_feed") | (F.col("valid") & ~F.col("is_duplicate")))
    versioned = spread_out(find_collisions(version_candidates(candidates)))

    row_cols = [c for c in classified.columns if c != "record_id"]
    judged = versioned.select("*", F.when(F.col("won"), F.lit("accepted")).otherwise(F.lit("stale")).alias("outcome"))
    decided = judged.where("is_feed").select("record_id", *row_cols, *DECISION_COLUMNS)
    undecided_extra = [
        F.lit(None).cast("int").alias("version"),
        F.lit(False).alias("collision"),
        F.lit(None).cast("int").alias("data_no"),
        F.lit(False).alias("is_current"),
        F.lit(False).alias("is_superseded"),
    ]
    undecided = feed_flagged.where(~F.col("valid") | F.col("is_duplicate")).select(
        "record_id",
        *row_cols,
        F.when(F.col("is_duplicate"), F.lit("duplicate")).otherwise(F.lit("rejected")).alias("outcome"),
        *undecided_extra,
    )
    outside = classified.where(~F.col("in_population")).select(
        "record_id",
        *row_cols,
        F.when(F.col("is_late"), F.lit("late")).otherwise(F.lit("rejected")).alias("outcome"),
        *undecided_extra,
    )
    rest = undecided.unionByName(outside)
    every = judged.select("record_id", *row_cols, *DECISION_COLUMNS, "is_feed", "won").unionByName(
        rest.select("*", F.lit(True).alias("is_feed"), F.lit(None).cast("boolean").alias("won"))
    )
    return {
        "classified": classified,
        "dup_flags": feed_flagged.select("record_id", "is_duplicate"),
        "outcomes": decided.unionByName(rest),
        "versions": versioned.select(*VERSION_COLUMNS),
        "every": every,
    }


def outcomes_in(every: DataFrame) -> DataFrame:
    """The ``outcomes`` of a validation from its stored ``every``."""
    return every.where("is_feed").drop("is_feed", "won")


def versions_in(every: DataFrame) -> DataFrame:
    """The ``versions`` of a validation from its stored ``every``."""
    return every.where("won is not null").select(*VERSION_COLUMNS)


def split_versions(versions: DataFrame) -> DataFrame:
    """Current and superseded rows: per key the newest winner or the untouched stored row."""
    return versions.where(F.col("is_current") | F.col("is_superseded")).select(
        F.when(F.col("is_current"), F.lit("current")).otherwise(F.lit("superseded")).alias("target"),
        *[c for c in versions.columns if c not in ("pos", "is_current", "is_superseded")],
    )


def family_of(df: DataFrame) -> Column:
    return X.family(F.col("source"))
