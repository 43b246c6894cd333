"""Segment migration: replay hold-out purchases against a frozen model.

The replay is a fold over each customer's lines. The fold never reads the
cluster and customers never interact, so it has a closed form in running
sums (with seed values m0, f0, d0, e0; 0 for an unseen customer):

* ``monetary = m0 + sum(amount)``, ``frequency = f0 + lines``,
  ``avg_basket = monetary / frequency``;
* ``discount_ratio = (m0*d0 + sum(discount)) / monetary`` (0 while monetary
  is 0), where discounts on lines before the first positive amount of a
  customer who starts from 0 are lost, as the fold resets the ratio there;
* ``pct_online = (e0*f0 + online lines) / frequency``;
* ``recency_days = max(0, phase end - ticket date)``;
* the other 19 features keep their seed values.

Amounts are divided by the month's seasonality index in phases that adjust
for seasonality. A ticket is keyed by ``(phase, customer_id, ticket_id)``,
dated by its earliest line, and scored once after all its lines. Ticket order
within a customer is phase, date, then ticket id text.

Lines are dealt out by customer; running sums and the previous cluster come from one window over each
customer's tickets. Customers with very many lines (a shared store card, say) use the bucketed
scans of ``cohortlens.operators.scan`` instead, so that they don't end up in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortlens.config import REPLAY_ONLINE_MARKERS
from cohortlens.functions.columns import contains_any, pct
from cohortlens.functions.runtime import materialize
from cohortlens.operators.clustering import SegmentModel, nearest_center, score_store
from cohortlens.operators.phases import phase_columns, phase_rows
from cohortlens.operators.quality import customer_lines
from cohortlens.operators.scan import previous_value, running_totals, split_keys
from cohortlens.operators.seasonality import seasonality_index

UPDATED_FEATURES = ("monetary", "frequency", "avg_basket", "recency_days",
                    "discount_ratio", "pct_online")
EVENT_COLUMNS = ("customer_id", "ticket_id", "date", "from_cluster", "to_cluster",
                 "direction", "phase", "type")
SCORED_COLUMNS = ("customer_id", "ticket_id", "date", "phase", "phase_order", "emit_new_customers", "seed_cluster", "cluster")
ORDER_BUCKET = ("phase_order", "date", "__prefix")
ORDER_REST = ("ticket_id",)
# Characters of the ticket id that subdivide a customer's day in ordered scans.
TICKET_PREFIX_CHARS = 3


def seed_features(store: DataFrame, model: SegmentModel) -> DataFrame:
    """Train customers with the model inputs (null as 0) and their seed cluster."""
    scored = score_store(store, model)
    feats = {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in model.scaler.features}
    return scored.select(F.trim("customer_id").alias("customer_id"),
                         *[c.alias(f) for f, c in feats.items()],
                         F.col("cluster").alias("seed_cluster"))


def seed_state(store: DataFrame, model: SegmentModel) -> DataFrame:
    """Starting state: features as an array in model order and the seed cluster."""
    seed = seed_features(store, model)
    return seed.select("customer_id", F.array(*model.scaler.features).alias("features"),
                       "seed_cluster")


def phase_lines(lines: DataFrame, phases: DataFrame) -> DataFrame:
    """Known-customer lines inside a phase, with the phase columns; other lines drop out."""
    rows = phase_rows(phases)
    if not rows:
        raise ValueError("no replay phases")
    tagged = customer_lines(lines).withColumns(phase_columns(rows, F.col("txn_date")))
    return tagged.filter(F.col("phase").isNotNull())


def replay_amounts(plines: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``amount``: sales, divided by the month's index in phases that adjust for seasonality."""
    idx = F.broadcast(index.select(F.col("month").alias("__m"), F.col("seasonality_index").alias("si")))
    lines = plines.withColumn("__m", F.month("txn_date")).join(idx, "__m", "left").drop("__m")
    amount = F.when(F.col("adjust_seasonality") & (F.col("si") > 0),
                    F.col("sales") / F.col("si")).otherwise(F.col("sales"))
    return lines.withColumn("amount", amount)


def replay_tickets(plines: DataFrame, index: DataFrame,
                   online_markers: Sequence[str] = REPLAY_ONLINE_MARKERS) -> DataFrame:
    """One row per ``(phase, customer_id, ticket_id)`` with the sums the fold needs."""
    lines = replay_amounts(plines, index)
    # First line with a positive amount within the ticket (a receipt, so bounded).
    w_ticket = Window.partitionBy("phase", "customer_id", "ticket_id")
    first_pos = F.min(F.when(F.col("amount") > 0, F.col("line_no"))).over(w_ticket)
    lines = lines.withColumn("__first_pos", first_pos)
    lost = F.when(F.col("__first_pos").isNull() | (F.col("line_no") < F.col("__first_pos")),
                  F.col("discount")).otherwise(F.lit(0.0))
    return lines.groupBy("phase", "phase_order", "end_date", "emit_new_customers",
                         "customer_id", "ticket_id").agg(
        F.min("txn_date").alias("date"),
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("discount").alias("disc"),
        F.sum(lost).alias("lost"),
        F.sum(contains_any("channel", online_markers).cast("long")).alias("n_online"),
    )


def _ticket_order() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("phase_order", "date", "ticket_id")


def _running_sums(tickets: DataFrame, in_buckets: bool) -> DataFrame:
    """Add each customer's sums up to and with each ticket.

    ``__cum_counted`` leaves out the discounts before a customer's first positive amount.
    """
    if in_buckets:
        key = F.struct("phase_order", "date", "ticket_id")
        first_pos = tickets.filter(F.col("amount") > 0).groupBy("customer_id").agg(F.min(key).alias("__fpk"))
        tickets = tickets.join(first_pos, "customer_id", "left").withColumn("__spent", key > F.col("__fpk")).drop("__fpk")
    else:
        earlier = _ticket_order().rowsBetween(Window.unboundedPreceding, -1)
        tickets = tickets.withColumn("__spent", F.max(F.col("amount") > 0).over(earlier))
    lost = F.when(F.col("__spent"), F.lit(0.0)).otherwise(F.col("lost"))
    sums = {"__cum_amount": F.col("amount"), "__cum_lines": F.col("n_lines"), "__cum_disc": F.col("disc"),
            "__cum_counted": F.col("disc") - lost, "__cum_online": F.col("n_online")}
    if in_buckets:
        tickets = tickets.withColumn("__prefix", F.substring("ticket_id", 1, TICKET_PREFIX_CHARS))
        return running_totals(tickets, "customer_id", ORDER_BUCKET, ORDER_REST, sums)
    so_far = _ticket_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tickets.withColumns({name: F.sum(value).over(so_far) for name, value in sums.items()})


def incremental_profiles(tickets: DataFrame, seed: DataFrame, model: SegmentModel,
                         count_by: str = "line", advance_tenure: bool = False,
                         as_of: dt.date | None = None, in_buckets: bool = False) -> DataFrame:
    """Profile after each ticket (all model features as columns) and its cluster.

    ``count_by='line'`` adds one to frequency per line (the default
    replay rule); ``'ticket'`` adds one per ticket (online share then counts tickets
    with an online line). With ``advance_tenure`` the tenure grows to the
    ticket date from the first purchase (derived from the seed's recency and
    tenure at ``as_of``, or the first replayed ticket of an unseen customer);
    by default it stays frozen at the seed value. ``in_buckets`` suits customers with
    more tickets than one task can order.
    """
    if count_by not in ("line", "ticket"):
        raise ValueError("count_by must be 'line' or 'ticket'")
    if advance_tenure and as_of is None:
        raise ValueError("advance_tenure needs the seed's as_of date")
    if count_by == "ticket":
        tickets = tickets.withColumns({"n_lines": F.lit(1).cast("long"),
                                       "n_online": (F.col("n_online") > 0).cast("long")})
    # The sums come first, while the rows are narrow and in order.
    t = _running_sums(tickets, in_buckets).join(seed, "customer_id", "left")
    m0 = F.coalesce(F.col("monetary"), F.lit(0.0))
    f0 = F.coalesce(F.col("frequency"), F.lit(0.0))
    d0 = F.coalesce(F.col("discount_ratio"), F.lit(0.0))
    e0 = F.coalesce(F.col("pct_online"), F.lit(0.0))
    t = t.withColumns({"__m0": m0, "__f0": f0, "__d0": d0, "__e0": e0})
    discount = F.when(F.col("__m0") > 0, F.col("__cum_disc")).otherwise(F.col("__cum_counted"))
    m = F.col("__m0") + F.col("__cum_amount")
    f = F.col("__f0") + F.col("__cum_lines")
    updated = {
        "monetary": m,
        "frequency": f,
        "avg_basket": m / f,
        "recency_days": F.greatest(F.datediff("end_date", "date"), F.lit(0)).cast("double"),
        "discount_ratio": F.when(m > 0, (F.col("__m0") * F.col("__d0") + discount) / m)
        .otherwise(F.lit(0.0)),
        "pct_online": (F.col("__e0") * F.col("__f0") + F.col("__cum_online")) / f,
    }
    if advance_tenure:
        first_seen = tickets.groupBy("customer_id").agg(F.min("date").alias("__first_replayed"))
        t = t.join(first_seen, "customer_id", "left")
        seeded_first = F.date_sub(F.lit(as_of), (F.col("recency_days") + F.col("tenure_days")).cast("int"))
        first = F.when(F.col("recency_days").isNotNull(), seeded_first).otherwise(
            F.col("__first_replayed"))
        updated["tenure_days"] = F.greatest(F.datediff("date", first), F.lit(0)).cast("double")
    feats = {name: (updated[name] if name in updated
                    else F.coalesce(F.col(name), F.lit(0.0)))
             for name in model.scaler.features}
    t = t.withColumns(feats)
    sc = model.scaler
    z = [(F.col(fn) - F.lit(mu)) / F.lit(s) for fn, mu, s in zip(sc.features, sc.means, sc.scales)]
    return t.withColumn("cluster", nearest_center(z, model.clusters, model.centers)
                        .getField("cluster"))


def scored_replay(lines: DataFrame, phases: DataFrame, seed: DataFrame, model: SegmentModel,
                  index: DataFrame | None = None,
                  online_markers: Sequence[str] = REPLAY_ONLINE_MARKERS,
                  count_by: str = "line", advance_tenure: bool = False,
                  as_of: dt.date | None = None, with_features: bool = True) -> DataFrame:
    """Scored profile per hold-out ticket, with the previous cluster.

    ``index`` defaults to the seasonality index computed over the replayed
    lines themselves. ``prev_cluster`` is the cluster after the customer's
    preceding ticket, else the seed cluster, else null. Without ``with_features``
    only the columns that events need are kept.
    """
    plines = phase_lines(lines, phases)
    # The lines are read for the monthly index, to find customers with very many of them, and for the tickets.
    idx = index if index is not None else materialize(seasonality_index(plines))
    columns = [*SCORED_COLUMNS, *(model.scaler.features if with_features else ())]
    few, many = split_keys(plines, "customer_id")
    profiles = incremental_profiles(replay_tickets(few, idx, online_markers), seed, model, count_by, advance_tenure, as_of).select(*columns)
    scored = materialize(profiles.withColumn("__prev", F.lag("cluster").over(_ticket_order())))
    if many is not None:
        # The scans read tickets and scored profiles several times: compute them once.
        tickets = materialize(replay_tickets(many, idx, online_markers))
        profiles = incremental_profiles(tickets, seed, model, count_by, advance_tenure, as_of, in_buckets=True)
        profiles = materialize(profiles.select(*columns, "__prefix"))
        prev = previous_value(profiles, "customer_id", ORDER_BUCKET, ORDER_REST, "cluster", "__prev")
        scored = scored.unionByName(prev.drop("__prefix"))
    return scored.withColumn("prev_cluster", F.coalesce("__prev", "seed_cluster")).drop("__prev")


def incremental_features(scored: DataFrame, model: SegmentModel) -> DataFrame:
    """Profile after each ticket as a feature array in model order."""
    return scored.select("customer_id", "ticket_id", "phase", "date",
                         F.array(*[F.col(f).cast("double") for f in model.scaler.features])
                         .alias("features"))


def direction(prev: Column, new: Column, rank: Mapping[int, int] | None = None) -> Column:
    """``upgrade`` toward a better (lower) rank, ``downgrade`` away, ``lateral`` on a tie.

    Without a rank table the cluster id is the rank (lower id, higher spend).
    """
    if rank:
        def r(c):
            expr = None
            for k, v in rank.items():
                expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
            return expr.otherwise(c)
        prev, new = r(prev), r(new)
    return (F.when(new < prev, F.lit("upgrade")).when(new > prev, F.lit("downgrade"))
            .otherwise(F.lit("lateral")))


def detect_migrations(scored: DataFrame, rank: Mapping[int, int] | None = None) -> DataFrame:
    """One event per cluster change, and one per new customer where the phase asks for it."""
    change = F.col("prev_cluster").isNotNull() & (F.col("prev_cluster") != F.col("cluster"))
    new = F.col("prev_cluster").isNull() & F.col("emit_new_customers")
    events = scored.filter(change | new)
    return events.select(
        "customer_id", "ticket_id", "date",
        F.col("prev_cluster").cast("int").alias("from_cluster"),
        F.col("cluster").cast("int").alias("to_cluster"),
        F.when(new, F.lit("new_client"))
        .otherwise(direction(F.col("prev_cluster"), F.col("cluster"), rank)).alias("direction"),
        "phase",
        F.when(new, F.lit("new_client_assignment")).otherwise(F.lit("migration")).alias("type"))


def current_segments(seed: DataFrame, scored: DataFrame) -> DataFrame:
    """Final cluster of every seeded or replayed customer; untouched ones keep the seed."""
    last = scored.groupBy("customer_id").agg(
        F.max_by("cluster", F.struct("phase_order", "date", "ticket_id")).alias("last_cluster"),
        F.count(F.lit(1)).alias("n_tickets"))
    out = seed.select("customer_id", "seed_cluster").join(last, "customer_id", "full_outer")
    cluster = F.coalesce("last_cluster", "seed_cluster")
    return out.select(
        "customer_id", F.col("seed_cluster").cast("int"), cluster.cast("int").alias("cluster"),
        F.coalesce("n_tickets", F.lit(0)).cast("bigint").alias("n_tickets"),
        (F.col("seed_cluster").isNull() | (cluster != F.col("seed_cluster"))).alias("changed"))


def migration_matrix(events: DataFrame, clusters: Sequence[int]) -> DataFrame:
    """Zero-filled K x K event counts over the model's clusters."""
    k = len(clusters)
    grid = events.sparkSession.createDataFrame(
        [(i, j) for i in range(k) for j in range(k)], "from_cluster int, to_cluster int")
    counts = (events.filter(F.col("from_cluster").between(0, k - 1)
                            & F.col("to_cluster").between(0, k - 1))
              .groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n_events")))
    return (grid.join(counts, ["from_cluster", "to_cluster"], "left")
            .select("from_cluster", "to_cluster",
                    F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events")))


def migration_transition_rates(events: DataFrame, clusters: Sequence[int]) -> DataFrame:
    """Share of each origin segment's departures that go to each target segment.

    Rows of the zero-filled matrix normalised to 1 (null for an origin without
    departures); the window runs over the K x K matrix only.
    """
    matrix = migration_matrix(events, clusters)
    w = Window.partitionBy("from_cluster")
    total = F.sum("n_events").over(w)
    return matrix.select("from_cluster", "to_cluster", "n_events",
                         F.when(total > 0, F.col("n_events") / total).alias("share"))


def migration_flows(events: DataFrame, top: int = 10) -> DataFrame:
    """Largest from -> to flows, ranked by count then ids."""
    counts = (events.filter(F.col("from_cluster").isNotNull())
              .groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n_events")))
    w = Window.orderBy(F.desc("n_events"), "from_cluster", "to_cluster")  # at most K*K rows
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("rank", "from_cluster", "to_cluster", "n_events"))


def migration_direction_summary(events: DataFrame) -> DataFrame:
    """Events per direction with share, distinct customers and date range, plus a total."""
    total = events.select(F.count(F.lit(1))).scalar()
    return (events.rollup("direction")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("customer_id").alias("n_customers"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .select("direction", "n_events",
                    pct(F.col("n_events"), total).alias("pct_events"),
                    "n_customers", "first_date", "last_date"))


def migration_monthly_timeline(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.trunc("date", "month").alias("month"), "type")
            .agg(F.count(F.lit(1)).alias("n_events")))


def migration_phase_summary(events: DataFrame, phases: DataFrame) -> DataFrame:
    """Migrations, new-customer assignments and customers per phase (every phase listed)."""
    per = events.groupBy("phase").agg(
        F.count_if(F.col("type") == "migration").alias("n_migrations"),
        F.count_if(F.col("type") == "new_client_assignment").alias("n_new_clients"),
        F.count_distinct("customer_id").alias("n_customers"))
    return (phases.select("phase").join(per, "phase", "left")
            .select("phase", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                               for c in ("n_migrations", "n_new_clients", "n_customers")]))


def migration_rate_by_segment(events: DataFrame, seed: DataFrame) -> DataFrame:
    """Distinct customers leaving each cluster over its seed size (can exceed 100)."""
    sizes = seed.groupBy(F.col("seed_cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("initial_size"))
    left = (events.filter(F.col("type") == "migration")
            .groupBy(F.col("from_cluster").alias("cluster"))
            .agg(F.count_distinct("customer_id").alias("n_left")))
    out = sizes.join(left, "cluster", "full_outer").filter(F.col("cluster").isNotNull())
    size = F.coalesce("initial_size", F.lit(0)).cast("bigint")
    n_left = F.coalesce("n_left", F.lit(0)).cast("bigint")
    return out.select(F.col("cluster").cast("int"), size.alias("initial_size"),
                      n_left.alias("n_left"), pct(n_left, size).alias("rate_pct"))


def migration_signals(events: DataFrame, lines: DataFrame, top_brands: int = 15) -> DataFrame:
    """Category mix, top brands and market mix of hold-out lines of customers with events."""
    who = events.select("customer_id").distinct()
    mine = lines.join(who, "customer_id", "left_semi")
    long = mine.select(F.inline(F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        F.struct(F.lit("brand").alias("dimension"), F.col("brand").alias("value")),
        F.struct(F.lit("market").alias("dimension"), F.col("market").alias("value")),
    ))).filter(F.col("value").isNotNull())
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n_lines"))
    w_all = Window.partitionBy("dimension")
    w_rank = Window.partitionBy("dimension").orderBy(F.desc("n_lines"), "value")
    ranked = counts.select("dimension", "value", "n_lines",
                           (F.col("n_lines") / F.sum("n_lines").over(w_all)).alias("share"),
                           F.row_number().over(w_rank).alias("rank"))
    return ranked.filter((F.col("dimension") != "brand") | (F.col("rank") <= top_brands))


def migration_cumulative_daily(events: DataFrame) -> DataFrame:
    """Per direction, events per day and running total on a gap-free calendar."""
    daily = events.groupBy("direction", F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_day"))
    spans = events.groupBy("direction").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = spans.select("direction", F.explode(F.sequence("lo", "hi")).alias("day"))
    w = (Window.partitionBy("direction").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    full = calendar.join(daily, ["direction", "day"], "left").withColumn(
        "n_day", F.coalesce("n_day", F.lit(0)).cast("bigint"))
    return full.select("direction", "day", "n_day",
                       F.sum("n_day").over(w).cast("bigint").alias("n_cumulative"))


def migration_snapshot(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Counts of migrations by direction and of new customers up to ``as_of``."""
    e = events.filter(F.col("date") <= F.lit(as_of))
    return e.agg(
        F.count_if(F.col("type") == "migration").alias("n_migrations"),
        F.count_if((F.col("type") == "migration") & (F.col("direction") == "upgrade")).alias("n_upgrade"),
        F.count_if((F.col("type") == "migration") & (F.col("direction") == "downgrade"))
        .alias("n_downgrade"),
        F.count_if((F.col("type") == "migration") & (F.col("direction") == "lateral")).alias("n_lateral"),
        F.count_if(F.col("type") == "new_client_assignment").alias("n_new_clients"))
