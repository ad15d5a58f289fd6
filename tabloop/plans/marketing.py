"""Marketing jobs: campaign message log, purchase log and the buyer propensity table.

The message log is the largest input and is skewed: one test address receives
every campaign. Every per-client aggregate below is a hash aggregate with a
map-side partial phase, so a hot client is combined inside each map task and
crosses the shuffle as one partial row per task. Distinct counts go through
Spark's two-phase distinct rewrite, which first groups on (client, value) and
so also splits a hot client across tasks.
"""

from __future__ import annotations

import logging


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.functions.lists import first_code, is_digit_code, last_code, list_literal_elements
from tabloop.ml.models import log_run
from tabloop.operators.clean import duplicate_report, strip_ws
from tabloop.operators.quantiles import quantiles
from tabloop.session import shared_path
from tabloop.sources.store import input_fingerprint, is_stored, materialize
from tabloop.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


MESSAGE_COLUMNS = ["bulk_campaign_id", "client_id", "message_id", "event", "channel", "date", "created_at"]

# Channel and event pairs that get their own per-client action count.
ACTION_PAIRS = [
    ("email", "click"), ("email", "complain"), ("email", "hard_bounce"), ("email", "hbq_spam"),
    ("email", "open"), ("email", "purchase"), ("email", "send"), ("email", "soft_bounce"),
    ("email", "subscribe"), ("email", "unsubscribe"),
    ("mobile_push", "click"), ("mobile_push", "close"), ("mobile_push", "hard_bounce"),
    ("mobile_push", "open"), ("mobile_push", "purchase"), ("mobile_push", "send"),
    ("mobile_push", "soft_bounce"),
]

# Trailing windows of purchase history, in days before the latest purchase date.
WINDOWS = [30, 60, 90, 180, 360]

# Lifetime-value bands: upper bounds (inclusive) and their labels; above the last is 'A'.
VALUE_BANDS = [(30_000, "E"), (50_000, "D"), (200_000, "C"), (1_000_000, "B")]

CHURN_DAYS = 360


# --------------------------------------------------------------------------- message log

def normalize_events(messages: DataFrame) -> DataFrame:
    """Trim white space around ``event`` and lower-case it; other columns as given."""
    return messages.withColumn("event", F.lower(strip_ws("event")))


def clean_message_log(messages: DataFrame) -> DataFrame:
    """Normalised events, exact duplicate rows collapsed (null equal to null)."""
    return normalize_events(messages).select(*MESSAGE_COLUMNS).distinct()


def message_log_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned campaign log, written as a table in the shared folder and read back.

    When the table is built, the number of removed duplicate rows goes to the log and the run log.
    """
    messages = read_table(spark, data_dir, "messages")
    path = shared_path(spark, "clean_messages", input_fingerprint(spark, [table_path(data_dir, "messages")]))
    new = not is_stored(spark, path)
    cleaned = materialize(spark, lambda: clean_message_log(messages), path)
    if new:
        kept = cleaned.count()
        counts = {"rows": kept, "duplicates_removed": messages.count() - kept}
        log_run(spark, shared_path(spark, "runs", "message_log_cleaning"), {"path": path}, counts)
        log.info("message log: %s", counts)
    return cleaned


MESSAGE_LOG_CLEANING_SQL = r"""
select distinct bulk_campaign_id, client_id, message_id,
       lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) as event, channel, date, created_at
from messages
"""


def daily_rollup(cleaned: DataFrame, by_channel: bool = False) -> DataFrame:
    """Events and distinct clients per day, campaign, event type (and channel)."""
    keys = ["date", "bulk_campaign_id", "event"] + (["channel"] if by_channel else [])
    src = cleaned.filter(F.col("channel").isNotNull()) if by_channel else cleaned
    return src.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("client_id").alias("clients"))


def daily_rollup_raw(messages: DataFrame, by_channel: bool = False) -> DataFrame:
    """``daily_rollup`` of the cleaned log, computed from the raw log in two
    shuffles instead of three: within a (day, campaign, event[, channel]) key,
    distinct rows of a client are its distinct (message, channel, created_at)
    values, so copies are dropped by that per-client distinct count and the
    key totals are plain sums over clients."""
    keys = ["date", "bulk_campaign_id", "event"] + (["channel"] if by_channel else [])
    m = normalize_events(messages)
    if by_channel:
        m = m.filter(F.col("channel").isNotNull())
    per_client = m.groupBy(*keys, "client_id").agg(
        F.count_distinct(F.struct("message_id", "channel", "created_at")).alias("_rows"))
    return per_client.groupBy(*keys).agg(F.sum("_rows").cast("bigint").alias("events"),
                                         F.count(F.lit(1)).alias("clients"))


def campaign_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rollup_raw(read_table(spark, data_dir, "messages"))


def campaign_channel_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rollup_raw(read_table(spark, data_dir, "messages"), by_channel=True)


_CLEAN_CTE = r"""
with clean as (
  select distinct bulk_campaign_id, client_id, message_id,
         lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) as event, channel, date, created_at
  from messages)
"""

CAMPAIGN_DAILY_EVENTS_SQL = _CLEAN_CTE + """
select date, bulk_campaign_id, event, count(*) as events, count(distinct client_id) as clients
from clean group by all
"""

CAMPAIGN_CHANNEL_DAILY_EVENTS_SQL = _CLEAN_CTE + """
select date, bulk_campaign_id, event, channel, count(*) as events,
       count(distinct client_id) as clients
from clean where channel is not null group by all
"""


def campaign_returns(messages: DataFrame, purchases: DataFrame) -> DataFrame:
    """Clients reached and clicking, orders, buyers and revenue of every campaign.

    An order names its campaign in its id, between the first two hyphens; orders without one share a row with a null
    campaign. Both logs are reduced to one row per campaign and client first, so a client with very many messages or
    orders weighs no more than others.
    """
    named = F.nullif(F.regexp_extract("message_id", "(?s)^[^-]*-([0-9]{1,18})-", 1), F.lit("")).cast("bigint")
    orders = purchases.groupBy("client_id", "message_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    bought = orders.select(named.alias("bulk_campaign_id"), "client_id", F.lit(1).alias("orders"), "revenue")
    reached = normalize_events(messages).select(
        "bulk_campaign_id", "client_id", *((F.col("event") == event).cast("int").alias(name) for event, name in (("send", "sent"), ("click", "clicked"))))
    per_client = bought.unionByName(reached, allowMissingColumns=True).groupBy("bulk_campaign_id", "client_id").agg(
        F.max("sent").alias("sent"), F.max("clicked").alias("clicked"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    found = per_client.groupBy("bulk_campaign_id").agg(
        F.coalesce(F.sum("sent"), F.lit(0)).alias("clients_sent"), F.coalesce(F.sum("clicked"), F.lit(0)).alias("clients_clicked"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.count("orders").alias("buyers"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return found.withColumn("revenue_per_client", F.try_divide("revenue", "clients_sent"))


def campaign_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_returns(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "purchases"))


CAMPAIGN_RETURN_SQL = _CLEAN_CTE + r""",
orders as (
  select nullif(regexp_extract(message_id, '(?s)^[^-]*-([0-9]{1,18})-', 1), '')::bigint as bulk_campaign_id, client_id, message_id, sum(quantity * price) as revenue
  from purchases group by all),
sent as (
  select bulk_campaign_id, count(distinct client_id) filter (event = 'send') as clients_sent, count(distinct client_id) filter (event = 'click') as clients_clicked
  from clean group by 1),
bought as (select bulk_campaign_id, count(*) as orders, count(distinct client_id) as buyers, sum(revenue) as revenue from orders group by 1)
select coalesce(s.bulk_campaign_id, b.bulk_campaign_id) as bulk_campaign_id, coalesce(clients_sent, 0) as clients_sent, coalesce(clients_clicked, 0) as clients_clicked,
  coalesce(orders, 0) as orders, coalesce(buyers, 0) as buyers, coalesce(revenue, 0) as revenue,
  case when clients_sent > 0 then coalesce(revenue, 0) / clients_sent end as revenue_per_client
from sent s full join bought b on s.bulk_campaign_id is not distinct from b.bulk_campaign_id
"""


def reach_estimate(messages: DataFrame, lg_k: int = 14, exact_below: int = 100) -> DataFrame:
    """Approximate distinct clients per campaign with mergeable HLL sketches.

    A sketch per campaign is a few kilobytes whatever the campaign size, and
    sketches merge across partitions (or stored days) without shuffling client
    ids. At lg_k = 14 the relative standard error is about 0.8%. Small
    campaigns stay in the sketch's exact coupon mode, so estimates below
    ``exact_below`` are rounded to the exact count. An estimate never exceeds
    the campaign's row count.
    """
    agg = messages.groupBy("bulk_campaign_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_k)).cast("double").alias("_est"),
        F.count(F.lit(1)).alias("_rows"))
    est = F.when(F.col("_est") < exact_below, F.round("_est")).otherwise(F.col("_est"))
    return agg.select("bulk_campaign_id", F.least(est, F.col("_rows").cast("double")).alias("clients_estimate"))


def campaign_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach_estimate(read_table(spark, data_dir, "messages"))


def message_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_report(read_table(spark, data_dir, "messages"), MESSAGE_COLUMNS)


MESSAGE_DUPLICATE_REPORT_SQL = """
with g as (select bulk_campaign_id, client_id, message_id, event, channel, date, created_at,
                  count(*) as n from messages group by all)
select sum(n)::bigint as rows, count(*) as distinct_rows, (sum(n) - count(*))::bigint as surplus,
       (sum(n) - count(*)) / sum(n) as surplus_share, count(*) filter (where n > 1) as duplicate_groups
from g
"""


# --------------------------------------------------------------------------- purchases

def with_category_codes(purchases: DataFrame) -> DataFrame:
    """Add the first (top-level) and last digit category codes of each line."""
    elements = list_literal_elements("category_ids")
    return purchases.withColumn("_cats", elements) \
        .withColumn("first_code", first_code(F.col("_cats"))) \
        .withColumn("last_code", last_code(F.col("_cats"))).drop("_cats")


def category_anomalies(purchases: DataFrame) -> DataFrame:
    """Non-numeric list elements and the number of purchase rows holding each."""
    elements = F.array_distinct(F.filter(list_literal_elements("category_ids"), lambda x: ~is_digit_code(x)))
    return purchases.select(F.explode(elements).alias("element")) \
        .groupBy("element").agg(F.count(F.lit(1)).alias("rows"))


def category_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_anomalies(read_table(spark, data_dir, "purchases"))


CATEGORY_CODE_ANOMALIES_SQL = r"""
with rows as (select row_number() over () as rid, category_ids from purchases),
parts as (select rid, trim(unnest(string_split(regexp_replace(trim(category_ids), '^\[|\]$', '', 'g'), ','))) as raw
          from rows),
els as (select distinct rid, regexp_replace(raw, '^''(.*)''$|^"(.*)"$', '\1\2') as element
        from parts where raw <> '')
select element, count(*) as rows from els
where not regexp_full_match(element, '[0-9]+') group by element
"""


def price_quantile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = read_table(spark, data_dir, "purchases")
    cutoff = F.lit(quantiles(purchases, "price", [0.99]).first()[0]).cast("double")
    return purchases.agg(
        cutoff.alias("cutoff"),
        F.count_if(F.col("price") <= cutoff).alias("rows_kept"),
        F.count_if(~(F.col("price") <= cutoff) | F.col("price").isNull()).alias("rows_dropped"))


PRICE_QUANTILE_TRIM_SQL = """
with c as (select quantile_cont(price, 0.99) as cutoff from purchases)
select c.cutoff, count(*) filter (where price <= c.cutoff) as rows_kept,
       count(*) filter (where not (price <= c.cutoff) or price is null) as rows_dropped
from purchases, c group by c.cutoff
"""


def purchase_features(purchases: DataFrame) -> DataFrame:
    """One row per buyer: recency, order size and value, favourite categories,
    purchase interval, churn flag and trailing-window totals.

    The anchor date is the latest purchase date (a scalar subquery). Lines are
    first aggregated to orders (client, message_id); the trailing windows are
    conditional aggregates over that one order table, so six windows cost one
    pass, not six.
    """
    as_of = purchases.select(F.max("date")).scalar()
    lines = with_category_codes(purchases).withColumn("value", F.col("quantity") * F.col("price"))
    window_cols = {}
    for w in WINDOWS:
        inside = F.col("date") >= F.date_sub(as_of, w)
        window_cols[f"_q{w}"] = F.sum(F.when(inside, F.col("quantity")))
        window_cols[f"_v{w}"] = F.sum(F.when(inside, F.col("value")))
        window_cols[f"_in{w}"] = F.max(inside.cast("int"))
    orders = lines.groupBy("client_id", "message_id").agg(
        F.sum("quantity").alias("_oq"), F.sum("value").alias("_ov"), *[v.alias(k) for k, v in window_cols.items()])
    per_order = [
        F.median("_oq").alias("avg_items_per_order"),
        F.avg("_ov").alias("avg_order_sum"),
    ]
    for w in WINDOWS:
        per_order += [
            F.coalesce(F.sum(f"_in{w}"), F.lit(0)).cast("bigint").alias(f"purchases_{w}d"),
            F.coalesce(F.sum(f"_q{w}"), F.lit(0)).cast("bigint").alias(f"items_{w}d"),
            F.coalesce(F.sum(f"_v{w}"), F.lit(0.0)).alias(f"cost_{w}d"),
        ]
    per_order.append(F.count(F.lit(1)).alias("purchases_all"))
    by_orders = orders.groupBy("client_id").agg(*per_order)
    by_lines = lines.groupBy("client_id").agg(
        F.max("date").alias("_last"), F.min("date").alias("_first"),
        F.count_distinct("date").alias("_dates"),
        F.sum("value").alias("lifetime_value"), F.sum("quantity").alias("_qty"),
        F.mode("first_code", True).alias("fav_category_top"),
        F.mode("last_code", True).alias("fav_category_last"))
    days = F.datediff(F.lit(as_of), F.col("_last"))
    out = by_lines.join(by_orders, "client_id").select(
        "client_id",
        days.cast("int").alias("days_from_last_purchase"),
        "avg_items_per_order", "avg_order_sum",
        F.try_divide(F.col("lifetime_value"), F.col("_qty")).alias("avg_item_price"),
        F.col("fav_category_top").cast("int"), F.col("fav_category_last").cast("int"),
        F.when(F.col("_dates") > 1, F.datediff("_last", "_first") / (F.col("_dates") - 1))
         .otherwise(F.lit(-1.0)).alias("avg_interval_days"),
        "lifetime_value",
        (days > CHURN_DAYS).cast("int").alias("churn_flag"),
        *[c for w in WINDOWS for c in (f"purchases_{w}d", f"items_{w}d", f"cost_{w}d")],
        F.col("purchases_all").cast("bigint"),
        F.coalesce(F.col("_qty"), F.lit(0)).cast("bigint").alias("items_all"),
        F.coalesce(F.col("lifetime_value"), F.lit(0.0)).alias("cost_all"))
    return out


def client_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_features(read_table(spark, data_dir, "purchases"))


_CODES_CTE = r"""
with rows as (select row_number() over () as rid, * from purchases),
parts as (select rid, generate_subscripts(arr, 1) as pos, unnest(arr) as raw
          from (select rid, string_split(regexp_replace(trim(category_ids), '^\[|\]$', '', 'g'), ',') as arr from rows)),
els as (select rid, pos, regexp_replace(trim(raw), '^''(.*)''$|^"(.*)"$', '\1\2') as el
        from parts where trim(raw) <> ''),
codes as (select rid,
   coalesce(max(case when pos = (select min(pos) from els e2 where e2.rid = els.rid) and regexp_full_match(el, '[0-9]+')
                     then try_cast(el as integer) end), -1) as first_code,
   coalesce(arg_max(case when regexp_full_match(el, '[0-9]+') then try_cast(el as integer) end,
                    case when regexp_full_match(el, '[0-9]+') then pos end), -1) as last_code
   from els group by rid),
lines as (select r.*, coalesce(c.first_code, -1) as first_code, coalesce(c.last_code, -1) as last_code,
                 r.quantity * r.price as value
          from rows r left join codes c using (rid))
"""

_PURCHASE_FEATURES_BODY = """
, anchor as (select max(date) as d from purchases),
orders as (select client_id, message_id, sum(quantity) as oq, sum(value) as ov,
  {order_windows}
  from lines, anchor group by client_id, message_id),
fav_top as (select client_id, first_code as code, count(*) as n from lines group by all),
fav_last as (select client_id, last_code as code, count(*) as n from lines group by all),
ft as (select client_id, arg_min(code, (-n, code)) as fav_category_top from fav_top group by client_id),
fl as (select client_id, arg_min(code, (-n, code)) as fav_category_last from fav_last group by client_id),
bl as (select client_id, max(date) as last_d, min(date) as first_d, count(distinct date) as dates,
              sum(value) as lifetime_value, sum(quantity) as qty from lines group by client_id),
bo as (select client_id, median(oq) as avg_items_per_order, avg(ov) as avg_order_sum,
  {client_windows}
  count(*) as purchases_all from orders group by client_id)
select bl.client_id, (anchor.d - bl.last_d)::integer as days_from_last_purchase,
  bo.avg_items_per_order::double as avg_items_per_order, bo.avg_order_sum,
  case when bl.qty = 0 then null else bl.lifetime_value / bl.qty end as avg_item_price,
  ft.fav_category_top, fl.fav_category_last,
  case when bl.dates > 1 then (bl.last_d - bl.first_d) / (bl.dates - 1) else -1.0 end as avg_interval_days,
  bl.lifetime_value, ((anchor.d - bl.last_d) > 360)::integer as churn_flag,
  {window_cols}
  bo.purchases_all, coalesce(bl.qty, 0)::bigint as items_all, coalesce(bl.lifetime_value, 0.0) as cost_all
from bl join bo using (client_id) join ft using (client_id) join fl using (client_id), anchor
"""


def _purchase_features_sql() -> str:
    ow = ",\n  ".join(
        f"sum(case when date >= anchor.d - {w} then quantity end) as q{w}, "
        f"sum(case when date >= anchor.d - {w} then value end) as v{w}, "
        f"max(case when date >= anchor.d - {w} then 1 else 0 end) as in{w}" for w in WINDOWS) + ","
    cw = "\n  ".join(
        f"coalesce(sum(in{w}), 0)::bigint as purchases_{w}d, coalesce(sum(q{w}), 0)::bigint as items_{w}d, "
        f"coalesce(sum(v{w}), 0.0) as cost_{w}d," for w in WINDOWS)
    wc = "\n  ".join(f"bo.purchases_{w}d, bo.items_{w}d, bo.cost_{w}d," for w in WINDOWS)
    return _CODES_CTE + _PURCHASE_FEATURES_BODY.format(
        order_windows=ow.rstrip(","), client_windows=cw, window_cols=wc)


CLIENT_PURCHASE_FEATURES_SQL = _purchase_features_sql()


# --------------------------------------------------------------------------- message features

def message_features(messages: DataFrame) -> DataFrame:
    """One row per messaged client: reach, event mix per channel, favourite
    event and a duplicate-based spam flag. Counts include duplicate rows.

    Exact copies are collapsed first into (row, multiplicity), in one scan and
    one shuffle that both parts below read. Counts, dates and the action mix are
    plain sums over it. For the distinct counts and the favourite event, each
    row lists its values by kind; these are summed per client and value, and
    then per client.
    """
    rows = normalize_events(messages).groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    actions = [F.sum(F.when((F.col("channel") == ch) & (F.col("event") == ev), F.col("_n")).otherwise(0))
               .cast("bigint").alias(f"actions_{ch}_{ev}") for ch, ev in ACTION_PAIRS]
    base = rows.groupBy("client_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("dup_count"), *actions)
    kinds = {"bulk_campaigns": "bulk_campaign_id", "messages": "message_id", "events": "event", "channels": "channel"}
    values = F.array(*[F.struct(F.lit(name).alias("kind"), F.col(col).cast("string").alias("value")) for name, col in kinds.items()])
    per_value = rows.select("client_id", "_n", F.inline(values)).filter(F.col("value").isNotNull()) \
        .groupBy("client_id", "kind", "value").agg(F.sum("_n").alias("_k"))
    most_frequent = F.when(F.col("kind") == "events", F.struct(-F.col("_k"), F.col("value")))
    reach = per_value.groupBy("client_id").agg(*[F.count_if(F.col("kind") == name).alias(name) for name in kinds],
                                               F.min_by("value", most_frequent).alias("pop_event"))
    out = base.join(reach, "client_id", "left")
    return out.select(
        "client_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("bulk_campaigns", "messages", "events", "channels")],
        "first_date", "last_date", "pop_event", "dup_count",
        (F.col("dup_count") >= 2).cast("int").alias("spam_factor"), *[f"actions_{ch}_{ev}" for ch, ev in ACTION_PAIRS])


def client_message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_features(read_table(spark, data_dir, "messages"))


def _message_features_sql() -> str:
    actions = ",\n  ".join(
        f"count(*) filter (where channel = '{ch}' and event = '{ev}') as actions_{ch}_{ev}"
        for ch, ev in ACTION_PAIRS)
    return r"""
with m as (select bulk_campaign_id, client_id, message_id,
                  lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) as event, channel, date, created_at
           from messages),
pe as (select client_id, event, count(*) as n from m group by all),
pop as (select client_id, arg_min(event, (-n, event)) as pop_event from pe group by client_id),
dist as (select client_id, count(*) as drows from (select distinct * from m) group by client_id),
a as (select client_id, count(distinct bulk_campaign_id) as bulk_campaigns, count(distinct message_id) as messages,
  count(distinct event) as events, count(distinct channel) as channels,
  min(date) as first_date, max(date) as last_date, count(*) as nrows,
  """ + actions + """
  from m group by client_id)
select a.client_id, bulk_campaigns, messages, events, channels, first_date, last_date, pop.pop_event,
  (nrows - drows) as dup_count, ((nrows - drows) >= 2)::integer as spam_factor,
  """ + ", ".join(f"actions_{ch}_{ev}" for ch, ev in ACTION_PAIRS) + """
from a join pop using (client_id) join dist using (client_id)
"""


CLIENT_MESSAGE_FEATURES_SQL = _message_features_sql()


# --------------------------------------------------------------------------- buyer table

MESSAGE_COUNT_COLUMNS = ["bulk_campaigns", "messages", "events", "channels", "dup_count", "spam_factor"] + \
    [f"actions_{ch}_{ev}" for ch, ev in ACTION_PAIRS]


def buyer_table(purchases: DataFrame, messages: DataFrame, target: DataFrame) -> DataFrame:
    """Purchase features, message features (gaps filled) and the target, one row per buyer.

    Each log is aggregated to one row per client before any join, so the joins
    are between client-level tables of bounded width.
    """
    pf = purchase_features(purchases)
    mf = message_features(messages)
    joined = pf.join(mf, "client_id", "left").join(target.select("client_id", "target"), "client_id", "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0)).cast(mf.schema[c].dataType) for c in MESSAGE_COUNT_COLUMNS}
    fills["pop_event"] = F.coalesce(F.col("pop_event"), F.lit("unknown"))
    return joined.withColumns(fills).select(*pf.columns, *[c for c in mf.columns if c != "client_id"], "target")


def buyer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The propensity training table, stored once per set of input files and reused."""
    names = ["purchases", "messages", "buyer_target"]
    fingerprint = input_fingerprint(spark, [table_path(data_dir, n) for n in names], {"job": "buyer_features"})
    path = shared_path(spark, "buyer_features", fingerprint)
    tables = {n: read_table(spark, data_dir, n) for n in names}
    return materialize(spark, lambda: buyer_table(tables["purchases"], tables["messages"], tables["buyer_target"]),
                       path)


def _buyer_features_sql() -> str:
    counts = ", ".join(f"coalesce(mf.{c}, 0) as {c}" for c in ["bulk_campaigns", "messages", "events", "channels"])
    actions = ", ".join(f"coalesce(mf.actions_{ch}_{ev}, 0) as actions_{ch}_{ev}" for ch, ev in ACTION_PAIRS)
    return f"""
with pf as ({CLIENT_PURCHASE_FEATURES_SQL}),
mf as ({CLIENT_MESSAGE_FEATURES_SQL})
select pf.*, {counts}, mf.first_date, mf.last_date,
       coalesce(mf.pop_event, 'unknown') as pop_event,
       coalesce(mf.dup_count, 0) as dup_count, coalesce(mf.spam_factor, 0)::integer as spam_factor,
       {actions}, t.target
from pf left join mf using (client_id) left join buyer_target t using (client_id)
"""


BUYER_FEATURES_SQL = _buyer_features_sql()


# --------------------------------------------------------------------------- response features

def response_features(messages: DataFrame, purchases: DataFrame, days: int = 30) -> DataFrame:
    """Open and click rates of sent messages, orders within ``days`` after a send,
    and the share of lines in the client's favourite top-level category.

    The time-range condition becomes an equi-join: each order expands to the
    ``days + 1`` dates a qualifying send could have, and is kept when one of
    them is a send date of the client. The expansion is bounded by the window
    and by the orders, not by the sends, so a client that receives every
    campaign adds no rows at all.
    """
    m = normalize_events(messages)
    msg_events = m.select("client_id", "message_id", "event").filter(F.col("message_id").isNotNull()) \
        .filter(F.col("event").isin("send", "open", "click")).distinct()
    msg = m.select("client_id").distinct().join(
        msg_events.groupBy("client_id").agg(
            F.count_if(F.col("event") == "send").alias("sends"), F.count_if(F.col("event") == "open").alias("opens"),
            F.count_if(F.col("event") == "click").alias("clicks")), "client_id", "left") \
        .select("client_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("sends", "opens", "clicks")])
    send_days = m.filter(F.col("event") == "send").select("client_id", "date").distinct()
    orders = purchases.select("client_id", "message_id", "date").distinct()
    candidates = orders.select("client_id", "message_id",
                               F.explode(F.sequence(F.date_sub("date", days), F.col("date"))).alias("date"))
    within = candidates.join(send_days, ["client_id", "date"], "left_semi") \
        .groupBy("client_id").agg(F.count_distinct("message_id").alias("orders_within_30d"))
    codes = with_category_codes(purchases).groupBy("client_id", "first_code").agg(F.count(F.lit(1)).alias("n"))
    share = codes.groupBy("client_id").agg((F.max("n") / F.sum("n")).alias("top_category_share"))
    return msg.join(within, "client_id", "left").join(share, "client_id", "left").select(
        "client_id", "sends", "opens", "clicks",
        F.try_divide(F.col("opens"), F.col("sends").cast("double")).alias("open_rate"),
        F.try_divide(F.col("clicks"), F.col("sends").cast("double")).alias("click_rate"),
        F.coalesce(F.col("orders_within_30d"), F.lit(0)).cast("bigint").alias("orders_within_30d"),
        "top_category_share")


def message_response_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_features(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "purchases"))


MESSAGE_RESPONSE_FEATURES_SQL = _CODES_CTE + r"""
, m as (select client_id, message_id, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) as event, date from messages),
msg as (select client_id,
   count(distinct case when event = 'send' then message_id end) as sends,
   count(distinct case when event = 'open' then message_id end) as opens,
   count(distinct case when event = 'click' then message_id end) as clicks
   from m group by client_id),
sends as (select distinct client_id, date as s from m where event = 'send'),
ord as (select distinct client_id, message_id, date from purchases),
w as (select o.client_id, count(distinct o.message_id) as n from ord o
      where exists (select 1 from sends s where s.client_id = o.client_id and s.s <= o.date and o.date <= s.s + 30)
      group by o.client_id),
fc as (select client_id, first_code, count(*) as n from lines group by all),
sh as (select client_id, max(n) / sum(n) as top_category_share from fc group by client_id)
select msg.client_id, sends, opens, clicks,
  case when sends = 0 then null else opens / sends end as open_rate,
  case when sends = 0 then null else clicks / sends end as click_rate,
  coalesce(w.n, 0) as orders_within_30d, sh.top_category_share
from msg left join w using (client_id) left join sh using (client_id)
"""


# --------------------------------------------------------------------------- value bands

def value_band(col: Column) -> Column:
    """'E' up to 30,000, 'D' up to 50,000, 'C' up to 200,000, 'B' up to 1,000,000, else 'A'."""
    expr = None
    for upper, label in VALUE_BANDS:
        expr = F.when(col <= upper, F.lit(label)) if expr is None else expr.when(col <= upper, F.lit(label))
    return expr.when(col.isNotNull(), F.lit("A"))


def rate_by_group(df: DataFrame, by: str, flag: str) -> DataFrame:
    """Count, positives and round(positives/count, 3) x 100 (half to even) per group."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col(flag) == 1).alias("positives")) \
        .withColumn("rate", F.bround(F.col("positives") / F.col("buyers"), 3) * 100)


def target_rate_by_value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = read_table(spark, data_dir, "purchases")
    ltv = purchases.groupBy("client_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("ltv"))
    target = read_table(spark, data_dir, "buyer_target")
    banded = ltv.join(target, "client_id").withColumn("band", value_band(F.col("ltv")))
    return rate_by_group(banded, "band", "target").select("band", "buyers", "positives", "rate")


TARGET_RATE_BY_VALUE_BAND_SQL = """
with ltv as (select client_id, sum(quantity * price) as v from purchases group by client_id),
b as (select case when v <= 30000 then 'E' when v <= 50000 then 'D' when v <= 200000 then 'C'
                  when v <= 1000000 then 'B' when v is not null then 'A' end as band, t.target
      from ltv join buyer_target t using (client_id))
select band, count(*) as buyers, count(*) filter (where target = 1) as positives,
       round_even(count(*) filter (where target = 1) / count(*), 3) * 100 as rate
from b group by band
"""


# --------------------------------------------------------------------------- label spellings

def similar_values(values: DataFrame, col: str, min_ratio: float = 95.0) -> DataFrame:
    """Pairs a < b of distinct values whose LCS ratio is at least ``min_ratio``.

    A high ratio bounds the length ratio, so candidates come from an equi-join
    on length: each value lists the lengths a partner may have. The edit distance
    is at most the number of characters outside the common subsequence, so the
    built-in one drops nearly all candidates before the exact ratio, which is
    computed in Arrow batches.
    """
    from tabloop.functions.similarity import lcs_ratio, max_length_for_ratio
    factor = max_length_for_ratio(min_ratio)
    distinct = values.select(F.col(col).alias("v")).filter(F.col("v").isNotNull()).distinct() \
        .withColumn("len", F.length("v"))
    wanted = distinct.select(F.col("v").alias("value_a"), F.explode(F.sequence(
        F.col("len"), F.floor(F.col("len") * factor).cast("int"))).alias("len"))
    partners = distinct.select(F.col("v").alias("value_b"), "len")
    cands = wanted.join(partners, "len").filter(F.col("value_a") != F.col("value_b"))
    pairs = cands.select(F.least("value_a", "value_b").alias("value_a"), F.greatest("value_a", "value_b")
                         .alias("value_b")).distinct()
    outside = (F.length("value_a") + F.length("value_b")) * (1 - min_ratio / 100)
    return pairs.filter(F.levenshtein("value_a", "value_b") <= outside + 1e-9).withColumn("ratio", lcs_ratio(F.col("value_a"), F.col("value_b"))) \
        .filter(F.col("ratio") >= min_ratio)


def event_label_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_values(read_table(spark, data_dir, "messages").select("event"), "event", 95.0)
