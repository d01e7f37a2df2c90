"""Packs that go together: types bought in the same week, and what to offer next."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subweek.sources.storage import checkpointed

RESULT = "market_id int, pack_types array<string>, baskets long, support double, lift double"


def bought_together(pack_daily: DataFrame, least_support: float = 0.001) -> DataFrame:
    """Sets of pack types that at least ``least_support`` of a market's baskets contain.

    A basket is what one subscriber bought in one week.  ``lift`` compares how
    often a set is bought with what chance would give: above 1, more often.
    Items carry their market, so one search covers all markets and no set
    crosses them.
    """
    item = F.concat_ws(":", "market_id", "pack_type")
    baskets = checkpointed(
        pack_daily.where(F.col("pack_type").isNotNull())
        .groupBy("market_id", "msisdn", "week_end").agg(F.collect_set(item).alias("items"))
    )
    sizes = baskets.groupBy("market_id").agg(F.count("*").alias("all_baskets")).collect()
    if not sizes:
        return baskets.sparkSession.createDataFrame([], RESULT)
    markets = baskets.sparkSession.createDataFrame(sizes, "market_id int, all_baskets long")
    # A hair below the smallest market's limit; the exact one follows.
    limit = least_support * min(n for _, n in sizes) / sum(n for _, n in sizes) * (1 - 1e-9)
    found = checkpointed(FPGrowth(itemsCol="items", minSupport=limit).fit(baskets).freqItemsets)
    market = F.substring_index(F.get("items", F.lit(0)), ":", 1).cast("int")
    share = found.withColumn("market_id", market).join(markets, "market_id").withColumn("support", F.col("freq") / F.col("all_baskets"))
    single = share.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), F.col("support").alias("alone"))
    sets = share.where((F.size("items") > 1) & (F.col("freq") >= F.lit(least_support) * F.col("all_baskets") * (1 - 1e-12)))
    types = F.array_sort(F.transform("items", lambda i: F.substring(i, F.instr(i, ":") + 1, F.length(i))))
    return (
        sets.select("market_id", types.alias("pack_types"), F.col("freq").alias("baskets"), "support", F.explode("items").alias("item"))
        .join(single, "item").groupBy("market_id", "pack_types", "baskets", "support").agg(F.product("alone").alias("chance"))
        .select("market_id", "pack_types", "baskets", "support", (F.col("support") / F.col("chance")).alias("lift"))
    )


def next_offers(population: DataFrame, kept_packs: DataFrame, cutoff: dt.date, offers: int = 3, half_life_days: int = 28) -> DataFrame:
    """The packs to offer each subscriber of ``population`` next, best first.

    What a subscriber bought comes first, recent purchases weighing more.
    Where that is not enough, the packs follow that most buyers of its
    favourite one bought too, and then the market's most bought ones.  A pack
    is a type with its validity, so a market has some dozens at most, and the
    lists per subscriber and per pack stay that short.
    """
    subscriber = ["market_id", "msisdn"]
    pack = F.struct("pack_type", "validity_days")
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(cutoff), "activity_date") / half_life_days)
    known = F.col("pack_type").isNotNull() & F.col("validity_days").isNotNull() & (F.col("activity_date") <= F.lit(cutoff))
    bought = kept_packs.where(known).groupBy(*subscriber, pack.alias("pack")).agg(F.sum(weight).alias("score"))

    def best_first(score: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct(-F.col(score), F.col("pack")))), lambda x: x["pack"])

    own = checkpointed(bought.groupBy(*subscriber).agg(best_first("score").alias("own")))
    each = own.select("market_id", F.explode("own").alias("favourite"), "own")
    market = each.groupBy("market_id", F.col("favourite").alias("pack")).agg(F.count("*").alias("buyers"))
    popular = market.groupBy("market_id").agg(best_first("buyers").alias("popular"))
    pairs = each.select("market_id", "favourite", F.explode("own").alias("pack")).where("pack <> favourite")
    also = pairs.groupBy("market_id", "favourite", "pack").agg(F.count("*").alias("buyers"))
    also = also.groupBy("market_id", "favourite").agg(best_first("buyers").alias("also"))
    asked = population.join(own, subscriber, "left").withColumn("favourite", F.get("own", F.lit(0)))
    lists = asked.join(F.broadcast(also), ["market_id", "favourite"], "left").join(F.broadcast(popular), "market_id")
    none = F.array().cast(own.schema["own"].dataType)
    ranked = F.slice(F.array_distinct(F.concat(F.coalesce("own", none), F.coalesce("also", none), "popular")), 1, offers)
    return lists.select("market_id", "week_end", "msisdn", F.posexplode(ranked).alias("place", "pack")).select(
        "market_id", "week_end", "msisdn", (F.col("place") + 1).alias("rank"), "pack.pack_type", "pack.validity_days"
    )
