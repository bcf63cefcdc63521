"""Change data capture: turn a customer change feed into dimensions.

A change feed holds full row images with an action (``I`` upsert, ``D``
delete, ``T`` truncate) and a sequence timestamp. The dimensions here depend
only on the *set* of changes, never on arrival order or batching:

* a change with a NULL sequence, or a non-truncate with a NULL key, is
  rejected;
* changes equal in key and sequence collapse to one: a delete wins (where
  deletes are configured), else the greatest image, comparing the attributes
  in column order with NULL lowest;
* type 1 keeps the winning change per key; a delete winner hides the key and
  a truncate at sequence ``t`` removes every change with sequence ``<= t``;
* type 2 keeps one version per key and sequence, valid on the half-open
  interval ``[__START_AT, __END_AT)`` up to the key's next sequence.

"Greatest" is decided by ``max`` over a struct, an aggregate that Spark
evaluates with map-side partial aggregation; a key holding a large share of
the feed is therefore combined inside each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata_etl.functions.schemas import (
    ACTION,
    CUSTOMER_COLUMNS,
    CUSTOMER_IMAGE,
    CUSTOMER_KEY,
    END_AT,
    FEED_COLUMNS,
    INGESTED_AT,
    SEQUENCE,
    START_AT,
)

DELETE = "D"
TRUNCATE = "T"

SCD1_COLUMNS = CUSTOMER_COLUMNS + [ACTION, SEQUENCE]


def is_delete(action: Column | None = None) -> Column:
    action = F.col(ACTION) if action is None else action
    return F.coalesce(action == F.lit(DELETE), F.lit(False))


def is_truncate(action: Column | None = None) -> Column:
    action = F.col(ACTION) if action is None else action
    return F.coalesce(action == F.lit(TRUNCATE), F.lit(False))


# ---------------------------------------------------------------- rejection


def rejection_reason(truncates: bool = True) -> Column:
    """Why a change must be rejected, or NULL when it is accepted.

    With truncates configured a NULL key is allowed on a truncate row; without
    them every NULL key is rejected.
    """
    null_key = F.col(CUSTOMER_KEY).isNull()
    if truncates:
        null_key = null_key & ~is_truncate()
    return (
        F.when(null_key, F.lit("null_key"))
        .when(F.col(SEQUENCE).isNull(), F.lit("null_sequence"))
    )


def rejected_changes(feed: DataFrame, truncates: bool = True) -> DataFrame:
    """Feed rows that dimension loading rejects, all columns plus ``reason``."""
    return feed.withColumn("reason", rejection_reason(truncates)).where(F.col("reason").isNotNull())


def accepted_changes(feed: DataFrame, truncates: bool = True) -> DataFrame:
    return feed.where(rejection_reason(truncates).isNull())


# ---------------------------------------------------------------- winners


def _image(with_action: bool) -> list[Column]:
    cols = [F.col(c) for c in CUSTOMER_IMAGE]
    if with_action:
        cols.append(F.col(ACTION))
    return cols


def truncate_mark(feed: DataFrame) -> DataFrame:
    """One row ``t``: the greatest sequence of an accepted truncate (NULL if none)."""
    return (
        feed.where(is_truncate() & F.col(SEQUENCE).isNotNull())
        .agg(F.max(SEQUENCE).alias("t"))
    )


def scd1_state(feed: DataFrame) -> DataFrame:
    """Winning change per key with deletes as tombstones; truncates not applied.

    Columns: the type 1 columns plus ``_is_delete``. Truncate rows are left out;
    they act through :func:`truncate_mark`.
    """
    changes = accepted_changes(feed, truncates=True).where(~is_truncate())
    winner = F.max(
        F.struct(
            F.col(SEQUENCE).alias("seq"),
            is_delete().alias("del"),
            *_image(with_action=True),
        )
    ).alias("w")
    return changes.groupBy(CUSTOMER_KEY).agg(winner).select(
        CUSTOMER_KEY,
        *[F.col(f"w.{c}").alias(c) for c in CUSTOMER_IMAGE],
        F.col(f"w.{ACTION}").alias(ACTION),
        F.col("w.seq").alias(SEQUENCE),
        F.col("w.del").alias("_is_delete"),
    )


def visible_scd1(state: DataFrame, mark: DataFrame) -> DataFrame:
    """The public type 1 table: tombstones and truncated keys hidden.

    ``mark`` is the one-row truncate mark, applied as a scalar subquery.
    """
    keep = ~F.col("_is_delete") & F.coalesce(F.col(SEQUENCE) > mark.scalar(), F.lit(True))
    return state.where(keep).select(*SCD1_COLUMNS)


def customer_scd1(feed: DataFrame) -> DataFrame:
    """Type 1 dimension with deletes (``D``) and truncates (``T``) applied."""
    return visible_scd1(scd1_state(feed), truncate_mark(feed))


def customer_scd1_upserts_only(feed: DataFrame) -> DataFrame:
    """Type 1 dimension with no delete or truncate predicate: every change upserts."""
    changes = accepted_changes(feed, truncates=False)
    winner = F.max(F.struct(F.col(SEQUENCE).alias("seq"), *_image(with_action=True))).alias("w")
    return changes.groupBy(CUSTOMER_KEY).agg(winner).select(
        CUSTOMER_KEY,
        *[F.col(f"w.{c}").alias(c) for c in CUSTOMER_IMAGE],
        F.col(f"w.{ACTION}").alias(ACTION),
        F.col("w.seq").alias(SEQUENCE),
    )


# ---------------------------------------------------------------- type 2


def collapsed_versions(feed: DataFrame, deletes: bool) -> DataFrame:
    """One row per accepted (key, sequence) with the winning image.

    Columns: key, ``seq``, the image columns and ``_is_delete`` (always
    FALSE without a delete predicate).
    """
    changes = accepted_changes(feed, truncates=False)
    if deletes:
        winner = F.max(F.struct(is_delete().alias("del"), *_image(with_action=True)))
    else:
        winner = F.max(F.struct(F.lit(False).alias("del"), *_image(with_action=False)))
    return (
        changes.groupBy(CUSTOMER_KEY, F.col(SEQUENCE).alias("seq"))
        .agg(winner.alias("w"))
        .select(
            CUSTOMER_KEY,
            "seq",
            *[F.col(f"w.{c}").alias(c) for c in CUSTOMER_IMAGE],
            F.col("w.del").alias("_is_delete"),
        )
    )


# Versions one window task orders at most; a key with more versions is split
# into sequence ranges of about this many versions each.
VERSIONS_PER_GROUP = 1_000_000


def longest_history(versions: DataFrame, key: str = CUSTOMER_KEY) -> int:
    """The most rows that one key has, 0 without rows."""
    return versions.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def with_next_sequence(
    versions: DataFrame,
    out: str = END_AT,
    key: str = CUSTOMER_KEY,
    seq: str = "seq",
    per_group: int = VERSIONS_PER_GROUP,
) -> DataFrame:
    """Add ``out``: the key's next greater sequence (NULL for the newest).

    ``versions`` holds one row per (key, sequence). A plain ``lead`` over each
    key would put all versions of a key in one task, so a key holding a large
    share of all changes would be ordered by a single task. Instead each key
    is cut into sequence ranges holding about ``per_group`` versions (one range
    for ordinary keys): ``lead`` runs within a range, and the last version of a
    range ends where the key's next non-empty range begins, found with a
    second ``lead`` over the small table of range starts. The longest history
    is looked up first (one small aggregate); when no key exceeds
    ``per_group``, a plain ``lead`` per key is used.
    """
    micros = F.unix_micros(F.col(seq))
    stats = versions.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(micros).alias("_lo"),
        F.max(micros).alias("_hi"),
    )
    longest = stats.agg(F.max("_n")).first()[0] or 0
    if longest <= per_group:
        # No key is too long for one task: a plain lead per key.
        return versions.withColumn(out, F.lead(seq).over(Window.partitionBy(key).orderBy(seq)))
    ranges = F.ceil(F.col("_n") / F.lit(per_group))
    width = F.greatest(F.ceil((F.col("_hi") - F.col("_lo") + 1) / ranges), F.lit(1))
    tagged = versions.join(stats, key).withColumn(
        "_sub", F.when(ranges <= 1, F.lit(0)).otherwise(F.floor((micros - F.col("_lo")) / width))
    ).drop("_n", "_lo", "_hi")
    within = tagged.withColumn(
        "_next", F.lead(seq).over(Window.partitionBy(key, "_sub").orderBy(seq))
    )
    starts = tagged.groupBy(key, "_sub").agg(F.min(seq).alias("_first"))
    following = starts.select(
        key,
        "_sub",
        F.lead("_first").over(Window.partitionBy(key).orderBy("_sub")).alias("_next_range"),
    )
    return (
        within.join(following, [key, "_sub"])
        .withColumn(out, F.coalesce(F.col("_next"), F.col("_next_range")))
        .drop("_sub", "_next", "_next_range")
    )


def history_from_versions(versions: DataFrame) -> DataFrame:
    """Type 2 rows from collapsed versions: each version ends where the next begins.

    Delete versions close the version before them and give no row.
    """
    return (
        with_next_sequence(versions)
        .where(~F.col("_is_delete"))
        .select(
            CUSTOMER_KEY,
            *CUSTOMER_IMAGE,
            F.col("seq").alias(START_AT),
            F.col(END_AT),
        )
    )


def customer_scd2(feed: DataFrame) -> DataFrame:
    """Type 2 history with no delete predicate: every accepted change is a version."""
    return history_from_versions(collapsed_versions(feed, deletes=False))


def customer_scd2_with_deletes(feed: DataFrame) -> DataFrame:
    """Type 2 history where a delete closes the open version and opens none."""
    return history_from_versions(collapsed_versions(feed, deletes=True))


def current_versions(feed: DataFrame) -> DataFrame:
    """Open versions of :func:`customer_scd2`: the newest version of each key.

    Computed as one aggregate per key (greatest sequence, then greatest image)
    instead of filtering the full history, so it needs no window and no sort.
    """
    changes = accepted_changes(feed, truncates=False)
    winner = F.max(F.struct(F.col(SEQUENCE).alias("seq"), *_image(with_action=False))).alias("w")
    return changes.groupBy(CUSTOMER_KEY).agg(winner).select(
        CUSTOMER_KEY,
        *[F.col(f"w.{c}").alias(c) for c in CUSTOMER_IMAGE],
        F.col("w.seq").alias(START_AT),
        F.lit(None).cast("timestamp").alias(END_AT),
    )


def key_history(scd2: DataFrame, key_value: int) -> DataFrame:
    """All versions of one key, oldest first."""
    return scd2.where(F.col(CUSTOMER_KEY) == F.lit(key_value)).orderBy(START_AT)


def as_of_snapshot(feed: DataFrame, instant) -> DataFrame:
    """The type 2 dimension as it stood at ``instant``.

    Per key: the greatest sequence at or before the instant with its winning
    image, ending at the key's least sequence after the instant. One aggregate
    pass, no window.
    """
    changes = accepted_changes(feed, truncates=False)
    t = F.lit(instant).cast("timestamp")
    before = F.when(
        F.col(SEQUENCE) <= t,
        F.struct(F.col(SEQUENCE).alias("seq"), *_image(with_action=False)),
    )
    after = F.when(F.col(SEQUENCE) > t, F.col(SEQUENCE))
    return (
        changes.groupBy(CUSTOMER_KEY)
        .agg(F.max(before).alias("w"), F.min(after).alias("e"))
        .where(F.col("w").isNotNull())
        .select(
            CUSTOMER_KEY,
            *[F.col(f"w.{c}").alias(c) for c in CUSTOMER_IMAGE],
            F.col("w.seq").alias(START_AT),
            F.col("e").alias(END_AT),
        )
    )


# ---------------------------------------------------------------- feed reports


def sequence_ties(feed: DataFrame) -> DataFrame:
    """Keys with several changes at one sequence and how many images they carry."""
    image = F.struct(*_image(with_action=True))
    return (
        feed.where(F.col(CUSTOMER_KEY).isNotNull() & F.col(SEQUENCE).isNotNull())
        .groupBy(CUSTOMER_KEY, SEQUENCE)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(image).alias("n_images"),
            F.max(is_delete()).alias("has_delete"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            CUSTOMER_KEY,
            SEQUENCE,
            F.col("n_rows").cast("bigint"),
            F.col("n_images").cast("bigint"),
            "has_delete",
        )
    )


def late_changes(feed: DataFrame) -> DataFrame:
    """Changes that arrived after a newer change of the same key had arrived.

    The feed is first reduced to one row per key and arrival instant (the
    newest sequence that arrived then); the running maximum over earlier
    arrivals is taken on that small table, so a busy key costs one row per
    load, not one per change.
    """
    rows = feed.where(F.col(CUSTOMER_KEY).isNotNull() & F.col(SEQUENCE).isNotNull())
    arrivals = rows.groupBy(CUSTOMER_KEY, INGESTED_AT).agg(F.max(SEQUENCE).alias("arrived_max"))
    earlier = Window.partitionBy(CUSTOMER_KEY).orderBy(INGESTED_AT).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = arrivals.select(
        CUSTOMER_KEY,
        INGESTED_AT,
        F.max("arrived_max").over(earlier).alias("newest_seen"),
    ).where(F.col("newest_seen").isNotNull())
    return (
        rows.join(seen, [CUSTOMER_KEY, INGESTED_AT])
        .where(F.col("newest_seen") > F.col(SEQUENCE))
        .select(CUSTOMER_KEY, ACTION, SEQUENCE, INGESTED_AT, "newest_seen")
    )


def scd_consistency(scd1: DataFrame, scd2_open: DataFrame) -> DataFrame:
    """Keys where the type 1 table and the open type 2 versions disagree."""
    a = scd1.select(CUSTOMER_KEY, F.struct(*CUSTOMER_IMAGE).alias("img1"), F.lit(True).alias("in1"))
    b = scd2_open.select(
        CUSTOMER_KEY, F.struct(*CUSTOMER_IMAGE).alias("img2"), F.lit(True).alias("in2")
    )
    joined = a.join(b, CUSTOMER_KEY, "full_outer")
    reason = (
        F.when(F.col("in2").isNull(), F.lit("only_scd1"))
        .when(F.col("in1").isNull(), F.lit("only_scd2_open"))
        .when(~F.col("img1").eqNullSafe(F.col("img2")), F.lit("different_image"))
    )
    return joined.select(CUSTOMER_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def changes_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """The changes that turn one full snapshot into the next, for sources that deliver no changes.

    Both hold one row per key. A key that is new or has another image gives an
    insert, which also updates; a key that is gone gives a delete with its old
    image. All changes carry the processing time as their sequence.
    """
    image = lambda side, name: side.select(CUSTOMER_KEY, F.struct(*CUSTOMER_COLUMNS).alias(name))
    both = image(old, "old").join(image(new, "new"), CUSTOMER_KEY, "full_outer")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce("new", "old").alias("row"), F.when(F.col("new").isNull(), DELETE).otherwise("I").alias(ACTION)
    ).select("row.*", ACTION, F.current_timestamp().alias(SEQUENCE))


# ---------------------------------------------------------------- dimension sizes per load


def dimension_counts_by_load(feed: DataFrame, load: Column, max_truncate_points: int = 10_000) -> DataFrame:
    """Sizes of every dimension after each load, as if rebuilt from the changes so far.

    ``load`` labels each feed row with the load that brought it (a date, a
    batch number); loads are ordered by that label. For each load ``L`` the
    dimensions are those of the changes with label ``<= L``.

    Nothing is repeated per load. Changes are reduced to one row per
    accepted (key, sequence) pair holding the first load that brought it, the
    first that brought a delete for it and the first that brought a
    non-truncate change. Every count is then a sum of +1/-1 steps at the loads
    where a pair or a key changes status, accumulated over the small table of
    loads:

    * a type 2 row appears when its pair first arrives;
    * a delete-aware row appears then and disappears when a delete arrives;
    * a key's open delete-aware version and its type 1 row depend on the
      key's winning pair, which can only change at loads that bring the key
      something; between two such loads a type 1 row can only disappear, when
      the truncate mark reaches the winner's sequence.

    Truncate marks only grow, so the load at which a sequence is truncated is
    found among the few loads that raise the mark (checked against
    ``max_truncate_points``).
    """
    f = feed.withColumn("_load", load)
    loads = f.select("_load").where(F.col("_load").isNotNull()).distinct()
    accepted = f.where(F.col(CUSTOMER_KEY).isNotNull() & F.col(SEQUENCE).isNotNull())
    pairs = accepted.groupBy(CUSTOMER_KEY, F.col(SEQUENCE).alias("seq")).agg(
        F.min("_load").alias("fa"),
        F.min(F.when(is_delete(), F.col("_load"))).alias("fdel"),
        F.min(F.when(~is_truncate(), F.col("_load"))).alias("fa1"),
    )

    def steps(df: DataFrame, at: str, metric: str, value: int) -> DataFrame:
        return df.where(F.col(at).isNotNull()).select(
            F.col(at).alias("L"), F.lit(metric).alias("m"), F.lit(value).alias("d")
        )

    first_per_key = pairs.groupBy(CUSTOMER_KEY).agg(F.min("fa").alias("fk"))
    parts = [
        steps(pairs, "fa", "scd2_rows", 1),
        steps(pairs, "fa", "scd2_delete_rows", 1),
        steps(pairs, "fdel", "scd2_delete_rows", -1),
        steps(first_per_key, "fk", "scd2_open_rows", 1),
        _winner_steps(pairs, "fa", "scd2_delete_open_rows", None),
        _winner_steps(pairs.where(F.col("fa1").isNotNull()), "fa1", "scd1_rows", _truncation_load(f, max_truncate_points)),
    ]
    deltas = parts[0]
    for p in parts[1:]:
        deltas = deltas.unionByName(p)
    per_load = deltas.groupBy("L").pivot("m", COUNT_NAMES).agg(F.sum("d"))
    running = Window.orderBy("L").rowsBetween(Window.unboundedPreceding, 0)
    return (
        loads.select(F.col("_load").alias("L"))
        .join(per_load, "L", "left")
        .select(
            "L",
            *[
                F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).cast("bigint").alias(c)
                for c in COUNT_NAMES
            ],
        )
    )


COUNT_NAMES = ["scd1_rows", "scd2_rows", "scd2_open_rows", "scd2_delete_rows", "scd2_delete_open_rows"]


def _winner_steps(pairs: DataFrame, arrival: str, metric: str, truncated_at) -> DataFrame:
    """+1/-1 steps of "the key's winning pair is visible", per load.

    Events of a key are the loads that bring it a pair or a delete. At each
    event the winner is the greatest sequence that has arrived (a running max
    over the key's arrivals, pre-aggregated to one row per key and load), and
    it is hidden once a delete for it has arrived. ``truncated_at`` maps a
    winner's sequence to the load at which a truncate hides it (None when
    truncates do not apply).
    """
    arrivals = pairs.groupBy(CUSTOMER_KEY, F.col(arrival).alias("E")).agg(F.max("seq").alias("s_new"))
    deletes = pairs.where(F.col("fdel").isNotNull()).select(
        CUSTOMER_KEY, F.col("fdel").alias("E"), F.lit(None).cast("timestamp").alias("s_new")
    )
    events = arrivals.unionByName(deletes).groupBy(CUSTOMER_KEY, "E").agg(F.max("s_new").alias("s_new"))
    by_key = Window.partitionBy(CUSTOMER_KEY).orderBy("E")
    events = events.select(
        CUSTOMER_KEY,
        "E",
        F.max("s_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)).alias("w"),
        F.lead("E").over(by_key).alias("E_next"),
    )
    winners = events.join(
        pairs.select(CUSTOMER_KEY, F.col("seq").alias("w"), F.col("fdel")), [CUSTOMER_KEY, "w"]
    )
    live = ~F.coalesce(F.col("fdel") <= F.col("E"), F.lit(False))
    stop = F.col("E_next")
    if truncated_at is not None:
        hidden = truncated_at(F.col("w"))
        stop = F.when(
            hidden.isNotNull() & (stop.isNull() | (hidden < stop)), hidden
        ).otherwise(stop)
    visible_from = F.when(live & (stop.isNull() | (stop > F.col("E"))), F.col("E"))
    # A start that is truncated at once (stop <= E) contributes nothing.
    marked = winners.select(visible_from.alias("start"), F.when(visible_from.isNotNull(), stop).alias("stop"))
    return (
        marked.where(F.col("start").isNotNull())
        .select(F.col("start").alias("L"), F.lit(metric).alias("m"), F.lit(1).alias("d"))
        .unionByName(
            marked.where(F.col("stop").isNotNull()).select(
                F.col("stop").alias("L"), F.lit(metric).alias("m"), F.lit(-1).alias("d")
            )
        )
    )


def _truncation_load(f: DataFrame, max_points: int):
    """A function from a sequence to the first load whose truncate mark reaches it.

    The mark only grows, so only the loads that raise it matter; their list is
    small (one entry per truncate that raised the mark) and is inlined into a
    CASE expression, checked against ``max_points``.
    """
    per_load = (
        f.where(is_truncate() & F.col(SEQUENCE).isNotNull())
        .groupBy("_load")
        .agg(F.max(SEQUENCE).alias("t"))
        .limit(max_points + 1)
        .collect()
    )
    if len(per_load) > max_points:
        raise ValueError(f"more than {max_points} truncating loads")
    points, mark = [], None
    for row in sorted(per_load, key=lambda r: r["_load"]):
        if mark is None or row["t"] > mark:
            mark = row["t"]
            points.append((row["_load"], mark))
    if not points:
        return lambda seq: F.lit(None)

    def at(seq: Column) -> Column:
        expr = None
        for load_value, t in points:
            cond = seq <= F.lit(t)
            expr = F.when(cond, F.lit(load_value)) if expr is None else expr.when(cond, F.lit(load_value))
        return expr

    return at


# ---------------------------------------------------------------- mergeable pair state
#
# The incremental dimensions keep one row per accepted (key, sequence) pair
# holding aggregates that merge associatively: merging a new batch's pairs
# into the stored pairs is another max / bool_or per pair. Every dimension is
# then a function of the pairs alone, so the result depends only on the set of
# changes, never on arrival order or batching.

PAIR_AGGREGATES = ["changed", "truncated", "has_del"]


def change_pairs(feed: DataFrame) -> DataFrame:
    """Mergeable aggregates per accepted (key, sequence) of a change feed.

    ``changed``: greatest image and action of the rows that are no truncates (type 1
    changes); ``truncated``: the same of truncates, mostly NULL, so that a change is
    moved and stored with one image; ``has_del``: a delete is among them.
    """
    changes = feed.where(F.col(CUSTOMER_KEY).isNotNull() & F.col(SEQUENCE).isNotNull())
    return changes.groupBy(CUSTOMER_KEY, F.col(SEQUENCE).alias("seq")).agg(
        F.max(F.when(~is_truncate(), F.struct(*_image(with_action=True)))).alias("changed"),
        F.max(F.when(is_truncate(), F.struct(*_image(with_action=True)))).alias("truncated"),
        F.max(is_delete()).alias("has_del"),
    )


def _versions(pairs: DataFrame) -> DataFrame:
    """Each pair with its greatest ``image`` over all rows (type 2 tie rule)."""
    return pairs.select(CUSTOMER_KEY, "seq", "has_del", F.greatest("changed", "truncated").alias("image"))


def merge_pairs(*parts: DataFrame) -> DataFrame:
    """Union pair states and re-aggregate: the merge of two states is a state."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(CUSTOMER_KEY, "seq").agg(*[F.max(c).alias(c) for c in PAIR_AGGREGATES])


def scd2_from_pairs(pairs: DataFrame, deletes: bool = False) -> DataFrame:
    """Type 2 rows of the keys in ``pairs`` (all pairs of each key must be present)."""
    ends = with_next_sequence(_versions(pairs))
    if deletes:
        ends = ends.where(~F.col("has_del"))
    return ends.select(
        CUSTOMER_KEY,
        *[F.col(f"image.{c}").alias(c) for c in CUSTOMER_IMAGE],
        F.col("seq").alias(START_AT),
        F.col(END_AT),
    )


def current_from_pairs(pairs: DataFrame) -> DataFrame:
    """Open type 2 versions: the greatest sequence of each key."""
    w = F.max(F.struct("seq", "image")).alias("w")
    return _versions(pairs).groupBy(CUSTOMER_KEY).agg(w).select(
        CUSTOMER_KEY,
        *[F.col(f"w.image.{c}").alias(c) for c in CUSTOMER_IMAGE],
        F.col("w.seq").alias(START_AT),
        F.lit(None).cast("timestamp").alias(END_AT),
    )


def scd1_state_from_pairs(pairs: DataFrame) -> DataFrame:
    """Winning type 1 change per key (tombstones included), as :func:`scd1_state` gives."""
    w = F.max(F.struct("seq", F.col("has_del").alias("del"), "changed")).alias("w")
    return pairs.where(F.col("changed").isNotNull()).groupBy(CUSTOMER_KEY).agg(w).select(
        CUSTOMER_KEY,
        *[F.col(f"w.changed.{c}").alias(c) for c in CUSTOMER_IMAGE],
        F.col(f"w.changed.{ACTION}").alias(ACTION),
        F.col("w.seq").alias(SEQUENCE),
        F.col("w.del").alias("_is_delete"),
    )
