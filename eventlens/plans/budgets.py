"""Prize budgets and their claims: splits, payouts, reconciliation,
calendars and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import date_key, floor_div, month_key, ts_to_ms, utc_date_of_ts
from eventlens.operators import allocation
from eventlens.operators.ordered import running_agg
from eventlens.operators.laws import write_checked
from eventlens.operators.tables import check_summary
from eventlens.session import read_table, run_folder, stored

DAY_MS = 86_400_000


def budget_split_proportional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid budget split in proportion to reproducible weights 0-9."""
    return allocation.split_proportional(read_table(spark, tables_dir, "budgets"))


BUDGET_SPLIT_PROPORTIONAL_SQL = """
WITH p AS (
  SELECT budget_id, total_cents, people, pos AS position,
         (('0x' || substr(md5('42:' || budget_id || ':' || pos), 1, 8))::BIGINT % 10)::INT AS weight
  FROM budgets, range(1, people + 1) r(pos)
  WHERE people >= 1 AND total_cents >= people),
s AS (SELECT *, sum(weight) OVER (PARTITION BY budget_id) AS ws FROM p)
SELECT budget_id, position::INT AS position, weight,
       CASE WHEN ws = 0 THEN total_cents / people ELSE total_cents * weight / ws END::DOUBLE AS share_cents
FROM s
"""


def budget_split_double_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid budget split in whole cents by the double-mean rule."""
    return allocation.split_double_mean(read_table(spark, tables_dir, "budgets"))


BUDGET_SPLIT_DOUBLE_MEAN_SQL = """
WITH RECURSIVE s(budget_id, people, position, rest, left_n, amount) AS (
  SELECT budget_id, people, 0, total_cents::BIGINT, people::BIGINT, NULL::BIGINT
  FROM budgets WHERE people >= 1 AND total_cents >= people
  UNION ALL
  SELECT budget_id, people, position + 1,
         CASE WHEN position + 1 = people THEN 0 ELSE rest - (1 + (('0x' || substr(md5('42:' || budget_id || ':' || (position + 1)), 1, 8))::BIGINT % (2 * (rest // left_n) - 1))) END,
         left_n - 1,
         CASE WHEN position + 1 = people THEN rest ELSE 1 + (('0x' || substr(md5('42:' || budget_id || ':' || (position + 1)), 1, 8))::BIGINT % (2 * (rest // left_n) - 1)) END
  FROM s WHERE position < people)
SELECT budget_id, position::INT AS position, amount AS amount_cents FROM s WHERE position >= 1
"""


def _ranked_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, one per claim_id, joined to their budget and ranked per budget
    by (claimed_at, claim_id).  The rank is a two-level running count by
    claim day, so a budget with very many claims is not one task."""
    claims = read_table(spark, tables_dir, "claims").dropDuplicates(["claim_id"])
    budgets = read_table(spark, tables_dir, "budgets")
    known = claims.join(budgets.select("budget_id", "people", "total_cents"), "budget_id", "left")
    known = known.withColumn("__known", F.col("people").isNotNull())
    ranked = running_agg(known.filter("__known"), ["budget_id"],
                         floor_div(ts_to_ms("claimed_at"), DAY_MS),
                         ["claimed_at", "claim_id"], F.lit(1).cast("long"), "claim_rank")
    unknown = known.filter(~F.col("__known")).withColumn("claim_rank", F.lit(None).cast("long"))
    return ranked.unionByName(unknown)


def claim_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim's rank, status and paid amount from its budget's balance."""
    budgets = read_table(spark, tables_dir, "budgets")
    ranked = _ranked_claims(spark, tables_dir)
    paid_counts = (ranked.filter(F.col("claim_rank").isNotNull())
                   .groupBy("budget_id").agg(F.count(F.lit(1)).alias("__claims"))
                   .join(budgets.select("budget_id", "people"), "budget_id")
                   .select("budget_id", F.least("__claims", "people").alias("paid")))
    amounts = allocation.payout_amounts(budgets, paid_counts)
    valid = (F.col("people") >= 1) & (F.col("total_cents") >= F.col("people"))
    status = (F.when(~F.col("__known"), "no_budget")
              .when(~valid, "invalid_budget")
              .when(F.col("claim_rank") > F.col("people"), "rejected")
              .otherwise("paid"))
    with_status = ranked.withColumn("status", status).withColumn("claim_rank", F.col("claim_rank").cast("int"))
    joined = with_status.join(amounts, ["budget_id", "claim_rank"], "left")
    return joined.select("claim_id", "budget_id", "claim_rank", "status",
                         F.when(F.col("status") == "paid", F.col("amount_cents")).alias("amount_cents"))


def budget_payout_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per budget: claims, paid claims, cents paid and left, completeness."""
    return reconciled(read_table(spark, tables_dir, "budgets"), claim_payouts(spark, tables_dir))


def reconciled(budgets: DataFrame, payouts: DataFrame) -> DataFrame:
    """The payouts of each budget against its total."""
    per = payouts.groupBy("budget_id").agg(
        F.count_distinct("claim_id").alias("claims"),
        F.count_if(F.col("status") == "paid").alias("paid_claims"),
        F.sum(F.when(F.col("status") == "paid", F.col("amount_cents"))).alias("paid_cents"))
    j = budgets.join(per, "budget_id", "left")
    paid_cents = F.coalesce(F.col("paid_cents"), F.lit(0)).cast("long")
    paid_claims = F.coalesce(F.col("paid_claims"), F.lit(0)).cast("long")
    return j.select("budget_id", F.coalesce(F.col("claims"), F.lit(0)).cast("long").alias("claims"),
                    paid_claims.alias("paid_claims"), paid_cents.alias("paid_cents"),
                    (F.col("total_cents") - paid_cents).alias("remaining_cents"),
                    ((paid_claims == F.col("people")) & (F.col("people") >= 1)).alias("complete"))


def claim_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per budget and day of its claim period, with calendar keys."""
    budgets = read_table(spark, tables_dir, "budgets")
    claims = read_table(spark, tables_dir, "claims")
    latest = claims.groupBy("budget_id").agg(F.max("claimed_at").alias("__last"))
    b = budgets.join(latest, "budget_id", "left")
    start = utc_date_of_ts("created_at")
    end = F.greatest(start, F.coalesce(utc_date_of_ts("__last"), start))
    days = b.select("budget_id", F.explode(F.sequence(start, end)).alias("day"))
    d = F.col("day")
    return days.select("budget_id", "day", date_key(d).alias("day_key"), month_key(d).alias("month_key"),
                       F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"),
                       ((F.dayofweek(d) + 5) % 7 + 1).alias("day_of_week"))


CLAIM_CALENDAR_SQL = """
WITH l AS (SELECT budget_id, max(claimed_at) AS last FROM claims GROUP BY 1),
b AS (SELECT b.budget_id, b.created_at::DATE AS s, greatest(b.created_at::DATE, coalesce(l.last::DATE, b.created_at::DATE)) AS e
      FROM budgets b LEFT JOIN l USING (budget_id)),
d AS (SELECT budget_id, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS day FROM b)
SELECT budget_id, day, strftime(day, '%Y%m%d')::INT AS day_key, strftime(day, '%Y%m')::INT AS month_key,
       year(day)::INT AS year, month(day)::INT AS month, day(day)::INT AS day_of_month, isodow(day)::INT AS day_of_week
FROM d
"""


def claim_budget_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim with its budget's attributes (nulls for unknown budgets)."""
    claims = read_table(spark, tables_dir, "claims")
    budgets = read_table(spark, tables_dir, "budgets").select(
        "budget_id", "owner_id", "total_cents", "people", F.col("created_at").alias("budget_created_at"))
    return claims.join(budgets, "budget_id", "left").select(
        "claim_id", "budget_id", "user_id", "claimed_at", "owner_id", "total_cents", "people", "budget_created_at")


CLAIM_BUDGET_ENRICH_SQL = """
SELECT c.claim_id, c.budget_id, c.user_id, c.claimed_at, b.owner_id, b.total_cents, b.people,
       b.created_at AS budget_created_at
FROM claims c LEFT JOIN budgets b USING (budget_id)
"""


def movements(budgets: DataFrame, claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Every valid budget funded and every claim paid as a movement on a user's account."""
    funded = budgets.filter(allocation.valid_budget()).select(
        F.col("owner_id").alias("user_id"), F.col("created_at").alias("moved_at"), F.lit("funded").alias("kind"),
        F.col("budget_id").alias("ref_id"), (-F.col("total_cents")).cast("long").alias("amount_cents"))
    return funded.unionByName(_paid_claims(claims, payouts).select(
        "user_id", F.col("claimed_at").alias("moved_at"), F.lit("won").alias("kind"),
        F.col("claim_id").alias("ref_id"), "amount_cents"))


def _paid_claims(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    return (claims.dropDuplicates(["claim_id"]).select("claim_id", "user_id", "claimed_at")
            .join(payouts.filter("status = 'paid'").select("claim_id", "amount_cents"), "claim_id"))


def ledger(budgets: DataFrame, claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """The movements with each account's running balance.  An account with very many
    movements is summed day by day."""
    return running_agg(movements(budgets, claims, payouts), ["user_id"], floor_div(ts_to_ms("moved_at"), DAY_MS),
                       ["moved_at", "kind", "ref_id"], F.col("amount_cents"), "balance_cents")


def ledger_balances(budgets: DataFrame, payouts: DataFrame):
    """The law of the ledger: what users gained in all is what the valid budgets no longer hold."""
    def law(written: DataFrame) -> str | None:
        moved = written.agg(F.coalesce(F.sum("amount_cents"), F.lit(0))).first()[0]
        left = (reconciled(budgets, payouts).join(budgets.filter(allocation.valid_budget()), "budget_id", "left_semi")
                .agg(F.coalesce(F.sum("remaining_cents"), F.lit(0))).first()[0])
        return None if moved == -left else f"movements add up to {moved} cents, budgets hold {left}"
    return law


def user_prize_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all users, written only if it balances."""
    budgets, claims = (read_table(spark, tables_dir, name) for name in ("budgets", "claims"))
    payouts = stored(claim_payouts(spark, tables_dir), "payouts")
    return write_checked(ledger(budgets, claims, payouts), run_folder(spark, "user_prize_ledger"),
                         [ledger_balances(budgets, payouts)])


def exposure(moves: DataFrame) -> DataFrame:
    """Per UTC day, the prize money funded, paid out and still owed, and the most owed at
    any moment of it.  Days without movements are included."""
    funded, paid = (F.sum(F.when(F.col("kind") == kind, sign * F.col("amount_cents")).otherwise(0))
                    for kind, sign in (("funded", -1), ("won", 1)))
    moments = moves.groupBy("moved_at").agg(funded.alias("funded"), paid.alias("paid"))
    owed = running_agg(moments, [], floor_div(ts_to_ms("moved_at"), 60_000), ["moved_at"],
                       F.col("funded") - F.col("paid"), "owed")
    per_day = owed.groupBy(utc_date_of_ts("moved_at").alias("day")).agg(
        F.sum("funded").alias("funded"), F.sum("paid").alias("paid"), F.max("owed").alias("most"))
    days = per_day.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null") \
        .select(F.explode(F.sequence("a", "b")).alias("day"))
    # One row for each day of the calendar, so a single running sum is enough.
    upto = F.sum(F.coalesce(F.col("funded") - F.col("paid"), F.lit(0))).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    funded, paid = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("funded", "paid"))
    return (days.join(per_day, "day", "left").withColumn("closing_cents", upto)
            .select("day", (F.col("closing_cents") - funded + paid).alias("opening_cents"), funded.alias("funded_cents"),
                    paid.alias("paid_cents"), "closing_cents", "most")
            .select("*", F.greatest("opening_cents", "most").alias("peak_cents")).drop("most"))


def daily_prize_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the prize budgets owe, day by day: how much money must be at hand."""
    budgets, claims = (read_table(spark, tables_dir, name) for name in ("budgets", "claims"))
    return exposure(movements(budgets, claims, claim_payouts(spark, tables_dir)))


# Over the tables and the view ``payouts``, the result of claim_payouts.
DAILY_PRIZE_EXPOSURE_SQL = """
WITH m AS (SELECT created_at AS moved, total_cents::HUGEINT AS f, 0::HUGEINT AS p FROM budgets
           WHERE people >= 1 AND total_cents >= people
           UNION ALL
           SELECT claimed_at, 0, amount_cents FROM payouts
           JOIN (SELECT DISTINCT ON (claim_id) claim_id, claimed_at FROM claims) USING (claim_id) WHERE status = 'paid'),
o AS (SELECT *, sum(f - p) OVER (ORDER BY moved) AS owed FROM m),
d AS (SELECT unnest(generate_series(min(moved)::DATE, max(moved)::DATE, INTERVAL 1 DAY))::DATE AS day FROM m),
g AS (SELECT day, coalesce(sum(f), 0) AS f, coalesce(sum(p), 0) AS p, max(owed) AS most FROM d LEFT JOIN o ON moved::DATE = day GROUP BY day),
c AS (SELECT *, sum(f - p) OVER (ORDER BY day) AS closing FROM g)
SELECT day, (closing - f + p)::BIGINT AS opening_cents, f::BIGINT AS funded_cents, p::BIGINT AS paid_cents,
       closing::BIGINT AS closing_cents, greatest(closing - f + p, most)::BIGINT AS peak_cents
FROM c
"""


def released_prizes(paid: DataFrame, checks: DataFrame, tasks: DataFrame) -> DataFrame:
    """``paid`` claims with their user's latest check before them and whether the prize may go.

    A prize goes if that check succeeded and all of its results are 'pass'.  An older check
    never stands in for the latest one.  Claims and checks of a user are taken in
    order day by day, so no pairs are listed.
    """
    check = F.struct(F.col("created_at").alias("checked_at"), "request_id")
    events = checks.select("user_id", F.col("created_at").alias("at"), F.lit(0).alias("claims"), check.alias("check")) \
        .unionByName(paid.select("user_id", F.col("claimed_at").alias("at"), F.lit(1).alias("claims"),
                                 "claim_id", "amount_cents"), allowMissingColumns=True)
    # Of one instant, checks come before claims.
    latest = running_agg(events, ["user_id"], floor_div(ts_to_ms("at"), DAY_MS), ["at", "claims"],
                         F.col("check"), "latest", agg="max").filter("claims = 1")
    passed = F.forall("results", lambda r: F.lower(F.trim(r)) == "pass") & (F.size("results") > 0)
    return (latest.select("claim_id", "user_id", "amount_cents", "latest.request_id", "latest.checked_at")
            .join(check_summary(tasks), "request_id", "left")
            .select("claim_id", "user_id", "amount_cents", "request_id", "checked_at", F.col("status").alias("check_status"),
                    F.coalesce((F.col("status") == "success") & passed, F.lit(False)).alias("release")))


def prize_release_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decides for every paid claim whether the prize is sent.  Writes the send list and the
    held claims as tables of their own and returns both."""
    claims, checks, tasks = (read_table(spark, tables_dir, name) for name in ("claims", "check_requests", "check_tasks"))
    paid = _paid_claims(claims, claim_payouts(spark, tables_dir))
    folder = run_folder(spark, "prize_release_screen")
    decided = stored(released_prizes(paid, checks, tasks), "prize-decisions")
    decided.filter("release").write.parquet(f"{folder}/send")
    decided.filter("not release").write.parquet(f"{folder}/held")
    return spark.read.schema(decided.schema).parquet(f"{folder}/send", f"{folder}/held")


# Over the tables and the view ``payouts``, the result of claim_payouts.
PRIZE_RELEASE_SCREEN_SQL = """
WITH c AS (SELECT DISTINCT ON (claim_id) claim_id, user_id, claimed_at FROM claims),
p AS (SELECT claim_id, user_id, claimed_at, amount_cents FROM payouts JOIN c USING (claim_id) WHERE status = 'paid'),
q AS (SELECT claim_id, max(row(created_at, request_id)) AS last FROM p JOIN check_requests r
      ON r.user_id = p.user_id AND r.created_at <= p.claimed_at GROUP BY claim_id),
t AS (SELECT request_id, bool_or(elapsed_ms IS NULL OR elapsed_ms > 3000) AS late, bool_or(coalesce(failed, true)) AS failed,
             count(result) AS results, count(*) FILTER (WHERE lower(trim(result)) = 'pass') AS passed
      FROM check_tasks GROUP BY request_id),
l AS (SELECT p.*, last[2] AS request_id, last[1] AS checked_at FROM p LEFT JOIN q USING (claim_id))
SELECT claim_id, user_id, amount_cents, request_id, checked_at,
       CASE WHEN late THEN 'timeout' WHEN failed THEN 'error' WHEN NOT failed THEN 'success' END AS check_status,
       coalesce(NOT late AND NOT failed AND results > 0 AND results = passed, false) AS release
FROM l LEFT JOIN t USING (request_id)
"""
