"""Keeping the listing state: the upsert that remembers the previous price, the
id registry upsert, replaying many runs at once, and NOT NULL enforcement.

Parquet has no MERGE, so a merge is a join whose output is the whole new
state; the caller writes it as a new version of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.schemas import REGISTRY_COLUMNS, STATE_COLUMNS, TRACKED_COLUMNS


def merge_outcomes(state: DataFrame, batch: DataFrame, only_newer: bool = True, carried: tuple[str, ...] = ()) -> DataFrame:
    """Merges a batch (one row per listing_id) into the state and tells what
    happened to each row: ``outcome`` is inserted, updated or kept. ``carried``
    names batch columns to add, NULL for ids that the batch lacks.

    * id in both, batch accepted: previous_price becomes the state's price,
      even if unchanged; every tracked column comes from the batch, a NULL
      replacing a known value. With ``only_newer`` (the default) the batch is
      accepted only when its observed_at is strictly later than the state's,
      so reruns and late rows change nothing; without it, always.
    * batch only: inserted with previous_price NULL.
    * state only: unchanged. Nothing is deleted.

    Presence flags decide each case; ``coalesce(new, old)`` would wrongly keep
    values the batch erases. The full outer join is on listing id: a state
    stored bucketed by id is read in place and only the batch is shuffled, and
    after the batch's one-row-per-id reduction no id is skewed.
    """
    s = state.select(*STATE_COLUMNS).withColumn("_in_state", F.lit(True)).alias("s")
    b = batch.select("listing_id", *TRACKED_COLUMNS, *carried).withColumn("_in_batch", F.lit(True)).alias("b")
    joined = s.join(b, F.col("s.listing_id") == F.col("b.listing_id"), "full_outer")
    in_state = F.col("s._in_state").isNotNull()
    in_batch = F.col("b._in_batch").isNotNull()
    later = F.coalesce(F.col("b.observed_at") > F.col("s.observed_at"), F.lit(False)) if only_newer else F.lit(True)
    take = in_batch & (~in_state | later)
    previous = (
        F.when(take & in_state, F.col("s.price"))
        .when(take, F.lit(None).cast("int"))
        .otherwise(F.col("s.previous_price"))
    )
    out = [F.coalesce(F.col("s.listing_id"), F.col("b.listing_id")).alias("listing_id"), previous.alias("previous_price")]
    out += [F.when(take, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in TRACKED_COLUMNS]
    outcome = F.when(take & in_state, "updated").when(take, "inserted").otherwise("kept")
    return joined.select(*out, outcome.alias("outcome"), *[F.col(f"b.{c}").alias(c) for c in carried])


def upsert_with_previous(state: DataFrame, batch: DataFrame, only_newer: bool = True) -> DataFrame:
    """The state after merging a batch, by the rules of ``merge_outcomes``."""
    return merge_outcomes(state, batch, only_newer).select(*STATE_COLUMNS)


def accepted_rows(runs: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Every row a listing's state goes through when each run's batch is merged
    in ``snapshot_at`` order, computed in one pass.

    ``runs`` holds one row per (snapshot_at, listing_id). Per listing, the
    sequence is the state row (if any) followed by its batch rows in run order.
    A row is accepted when it is the first of the sequence (the state row, or
    the insert of a new id) or when its observed_at is strictly later than
    every earlier row's: exactly the rows sequential merges with the
    strictly-later rule would apply. ``_origin`` (0 for the state row) and
    ``_run`` order the rows of a listing.

    The windows partition by listing id; each partition holds one row per run
    the listing appeared in, so no group grows with the row count.
    """
    cols = ["listing_id", *TRACKED_COLUMNS]
    seq = runs.select(
        *cols, F.lit(1).alias("_origin"), F.col("snapshot_at").alias("_run"),
        F.lit(None).cast("int").alias("previous_price"),
    )
    if state is not None:
        seq = state.select(
            *cols, F.lit(0).alias("_origin"), F.lit(None).cast("timestamp").alias("_run"), F.col("previous_price"),
        ).unionByName(seq)
    w = Window.partitionBy("listing_id").orderBy("_origin", "_run")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    first_obs = F.first("observed_at").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prior_max = F.max("observed_at").over(before)
    is_first = F.row_number().over(w) == 1
    accepted = is_first | (first_obs.isNotNull() & F.coalesce(F.col("observed_at") > prior_max, F.lit(False)))
    return seq.withColumn("_accepted", accepted).where("_accepted").drop("_accepted")


def replay_runs(runs: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """The state that merging each run's batch in ``snapshot_at`` order leaves:
    the last accepted row of each listing. Its previous_price is the price of the
    accepted row before it, NULL for a lone insert, and the state's own
    previous_price when nothing was accepted."""
    acc = accepted_rows(runs, state)
    w = Window.partitionBy("listing_id").orderBy("_origin", "_run")
    is_last = F.lead(F.lit(1)).over(w).isNull()
    prior_price = F.lag("price").over(w)
    final = acc.withColumn("_last", is_last).withColumn("_prior_price", prior_price).where("_last")
    previous = F.when(F.col("_origin") == 0, F.col("previous_price")).otherwise(F.col("_prior_price"))
    return final.select("listing_id", previous.alias("previous_price"), *TRACKED_COLUMNS)


def fold_runs(state: DataFrame, runs: DataFrame) -> DataFrame:
    """Same result as ``replay_runs(runs, state)``, shaped for a large state
    and a small batch of runs: the state is only joined by listing id (a
    bucketed state is read in place, never shuffled), and the per-listing
    window runs over the batch rows alone.

    Each batch row carries the state's observed_at and price. A row of a
    listing in the state is accepted when its observed_at is strictly later
    than the state's and than every earlier batch row's; a new listing's first
    row is accepted as the insert. The last accepted row per listing becomes
    its new state; its previous_price is the price of the accepted row before
    it, or the state's price when it is the first accepted one.
    """
    cols = ["listing_id", *TRACKED_COLUMNS]
    known = state.select(
        "listing_id", F.lit(True).alias("_in_state"), F.col("observed_at").alias("_state_obs"),
        F.col("price").alias("_state_price"),
    )
    rows = runs.select(*cols, "snapshot_at").join(known, "listing_id", "left")
    w = Window.partitionBy("listing_id").orderBy("snapshot_at")
    prior_max = F.max("observed_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    first_obs = F.first("observed_at").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    beats_prior = prior_max.isNull() | F.coalesce(F.col("observed_at") > prior_max, F.lit(False))
    in_state = F.col("_in_state").isNotNull()
    accepted = F.when(
        in_state, F.coalesce(F.col("observed_at") > F.col("_state_obs"), F.lit(False)) & beats_prior
    ).otherwise(
        (F.row_number().over(w) == 1)
        | (first_obs.isNotNull() & F.coalesce(F.col("observed_at") > prior_max, F.lit(False)))
    )
    acc = rows.withColumn("_accepted", accepted).where("_accepted")
    prior_price = F.lag("price").over(w)
    has_prior = F.lag(F.lit(1)).over(w).isNotNull()
    last = acc.withColumn("_last", F.lead(F.lit(1)).over(w).isNull()).withColumn(
        "_previous", F.when(has_prior, prior_price).when(in_state, F.col("_state_price"))
    ).where("_last")
    updates = last.select(*cols, F.col("_previous").alias("previous_price"), F.lit(True).alias("_upd")).alias("u")
    st = state.select(*STATE_COLUMNS).alias("s")
    joined = st.join(updates, F.col("s.listing_id") == F.col("u.listing_id"), "full_outer")
    take = F.col("u._upd").isNotNull()
    out = [F.coalesce(F.col("s.listing_id"), F.col("u.listing_id")).alias("listing_id")]
    out += [F.when(take, F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in STATE_COLUMNS[1:]]
    return joined.select(*out)


def upsert_ids(registry: DataFrame, state: DataFrame) -> DataFrame:
    """Registry merge: ids in the state get the state's url, new ids are added,
    registry-only ids keep their row. Other state columns are ignored."""
    fresh = state.select(*REGISTRY_COLUMNS)
    kept = registry.select(*REGISTRY_COLUMNS).join(fresh.select("listing_id"), "listing_id", "left_anti")
    return kept.unionByName(fresh)


def link_changes(registry: DataFrame, state: DataFrame) -> DataFrame:
    """Registry links the next registry merge would replace."""
    r = registry.select("listing_id", F.col("url").alias("registry_url"))
    s = state.select("listing_id", F.col("url").alias("state_url"))
    return r.join(s, "listing_id").where(F.col("registry_url") != F.col("state_url"))


def not_null_guard(c: str, table: str) -> Column:
    """The column itself, or a failing expression when it is NULL."""
    msg = f"{table}.{c} must not be NULL"
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(msg))).otherwise(F.col(c)).alias(c)


def enforce_not_null(df: DataFrame, required: list[str], table: str) -> DataFrame:
    """Projects ``df`` so that writing it fails on a NULL in a required column.

    The check runs inside the write's own projection, so it costs no extra pass
    and the failed write leaves no committed version behind."""
    return df.select(*[not_null_guard(c, table) if c in required else F.col(c) for c in df.columns])


def null_counts(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    """One row per required column: (table_name, column_name, null_rows)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    pairs = ", ".join(f"'{c}', `{c}`" for c in required)
    return counts.selectExpr(f"stack({len(required)}, {pairs}) as (column_name, null_rows)").select(
        F.lit(table).alias("table_name"), "column_name", "null_rows"
    )
