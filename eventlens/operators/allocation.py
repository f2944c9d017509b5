"""Splitting budgets among recipients, reproducibly.

Draws come from :func:`eventlens.functions.columns.md5_draw` of
``'<seed>:<budget_id>:<position>'``, so any run (and any engine with MD5)
gives the same split.  A budget is valid when ``people >= 1`` and
``total_cents >= people``.

The sequential splits fold over a budget's positions with ``F.aggregate``
inside one row, so memory per task is bounded by the recipients of one
budget, never by the table.  Appending to an array copies it, so the amounts are
gathered in blocks and a budget with a million recipients stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import TWO_POW_32, int_div, md5_draw


FOLD_BLOCK = 100


def draw(seed: int, budget_id: Column, position: Column) -> Column:
    return md5_draw(F.concat(F.lit(f"{seed}:"), budget_id.cast("string"), F.lit(":"),
                             position.cast("string")))


def valid_budget(people="people", total="total_cents") -> Column:
    return (F.col(people) >= 1) & (F.col(total) >= F.col(people))


def split_proportional(budgets: DataFrame, seed: int = 42) -> DataFrame:
    """Shares proportional to draws mod 10; all-zero weights split equally.

    The weight sum per budget is a grouped aggregate joined back, rather than
    a window, so a budget with very many recipients is not one task.
    """
    rows = (budgets.filter(valid_budget())
            .select("budget_id", "total_cents", "people",
                    F.explode(F.sequence(F.lit(1), F.col("people"))).alias("position"))
            .withColumn("weight", F.pmod(draw(seed, F.col("budget_id"), F.col("position")), F.lit(10)).cast("int")))
    sums = rows.groupBy("budget_id").agg(F.sum("weight").alias("__wsum"))
    joined = rows.join(sums, "budget_id")
    share = F.when(F.col("__wsum") == 0, F.col("total_cents") / F.col("people")) \
        .otherwise((F.col("total_cents") * F.col("weight")) / F.col("__wsum"))
    return joined.select("budget_id", F.col("position").cast("int"), "weight",
                         share.cast("double").alias("share_cents"))


def _paid_in_turn(first: Column, last: Column, rest: Column, amount) -> Column:
    """Pay positions ``first`` to ``last`` one after another: ``amount(rest, position)``
    of what is left.  A struct of the final ``rest`` and the ``amounts``."""
    def pay(acc, k):
        cents = amount(acc["rest"], k)
        return F.struct((acc["rest"] - cents).alias("rest"), F.array_append(acc["amounts"], cents).alias("amounts"))

    def pay_block(acc, start):
        return F.aggregate(F.sequence(start, F.least(start + (FOLD_BLOCK - 1), last)),
                           F.struct(acc["rest"].alias("rest"), F.array().cast("array<long>").alias("amounts")), pay,
                           lambda done: F.struct(done["rest"].alias("rest"),
                                                 F.array_append(acc["blocks"], done["amounts"]).alias("blocks")))

    starts = F.when(last >= first, F.sequence(first, last, F.lit(FOLD_BLOCK).cast("long"))) \
        .otherwise(F.array().cast("array<long>"))
    return F.aggregate(starts, F.struct(rest.cast("long").alias("rest"), F.array().cast("array<array<long>>").alias("blocks")),
                       pay_block, lambda done: F.struct(done["rest"].alias("rest"),
                                                        F.flatten(done["blocks"]).alias("amounts")))


def split_double_mean(budgets: DataFrame, seed: int = 42) -> DataFrame:
    """Whole-cent split: each draw is uniform on 1 .. 2*(rest div left) - 1 and
    the last recipient takes the rest."""
    people = F.col("people").cast("long")

    def amount(rest, k):
        return F.pmod(draw(seed, F.col("budget_id"), k), int_div(rest, people - k + 1) * 2 - 1) + 1

    paid = _paid_in_turn(F.lit(1).cast("long"), people - 1, F.col("total_cents"), amount)
    folded = budgets.filter(valid_budget()).select("budget_id", paid.alias("acc"))
    return (folded.select("budget_id", F.posexplode(F.array_append("acc.amounts", F.col("acc.rest"))).alias("pos", "amount_cents"))
            .select("budget_id", (F.col("pos") + 1).cast("int").alias("position"), "amount_cents"))


def payout_amounts(budgets: DataFrame, paid_counts: DataFrame, seed: int = 42) -> DataFrame:
    """Amounts paid to the 1st .. n-th claim of each valid budget, where n is
    ``paid`` from ``paid_counts`` (budget_id, paid).

    The k-th claim gets ``(D * 2 * rest) div (left * 2**32)`` computed in exact
    decimals, raised to at least 1 and lowered to at most ``rest - (left - 1)``
    so every later claim can still be paid a cent; the last recipient takes
    the rest.
    """
    start = paid_counts.select("budget_id", F.lit(0).cast("long").alias("paid_before"),
                               F.lit(None).cast("long").alias("rest_before"), "paid")
    return payout_amounts_from(budgets, start, seed)


def payout_amounts_from(budgets: DataFrame, progress: DataFrame, seed: int = 42) -> DataFrame:
    """Continue paying budgets: ``progress`` holds ``budget_id, paid_before``
    (claims already paid), ``rest_before`` (balance left, null for the full
    total) and ``paid`` (claims to pay now).  Returns ``budget_id, claim_rank,
    amount_cents`` for ranks ``paid_before + 1 .. paid_before + paid``."""
    b = budgets.filter(valid_budget()).join(progress, "budget_id")

    def amount(rest, k):
        left = F.col("people").cast("long") - k + 1
        d = draw(seed, F.col("budget_id"), k).cast("decimal(38,0)")
        raw = int_div(d * F.lit(2).cast("decimal(38,0)") * rest.cast("decimal(38,0)"),
                      (left * F.lit(TWO_POW_32)).cast("decimal(38,0)")).cast("long")
        bounded = F.least(F.greatest(raw, F.lit(1).cast("long")), rest - (left - 1))
        return F.when(left == 1, rest).otherwise(bounded)

    before = F.col("paid_before").cast("long")
    paid = _paid_in_turn(before + 1, before + F.col("paid").cast("long"),
                         F.coalesce(F.col("rest_before"), F.col("total_cents")), amount)
    folded = b.select("budget_id", "paid_before", paid.alias("acc"))
    return (folded.select("budget_id", "paid_before", F.posexplode("acc.amounts").alias("pos", "amount_cents"))
            .select("budget_id", (F.col("paid_before") + F.col("pos") + 1).cast("int").alias("claim_rank"),
                    "amount_cents"))
