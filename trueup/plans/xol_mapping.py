"""Changes between successive deliveries of the excess-of-loss line mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueup.functions import money_sum
from trueup.operators import sized_broadcast
from trueup.operators.lineage import materialize
from trueup.plans.xol import MAP_KEYS, UNKNOWN
from trueup.sources import read_table


def line_type_changes(deliveries: DataFrame) -> DataFrame:
    """Pairs of line code and description whose line types differ from those of the delivery before.

    Each delivered_on is a whole delivery. A pair that a delivery doesn't have, or has without a
    line type, counts as having the type Unknown, so added and dropped pairs are changes too.
    """
    dates = materialize(deliveries.select("delivered_on").distinct()
                        .withColumn("n", F.row_number().over(Window.orderBy("delivered_on")))
                        .withColumn("previous_delivered_on", F.lag("delivered_on").over(Window.orderBy("delivered_on"))))
    types = (deliveries.groupBy("delivered_on", *MAP_KEYS).agg(F.sort_array(F.collect_set("lob_type_code")).alias("types"))
             .join(F.broadcast(dates.select("delivered_on", "n")), "delivered_on"))
    # every delivery's types meet those of the one before under the later one's number
    sides = types.select(*MAP_KEYS, F.explode(F.array(
        F.struct("n", F.col("types").alias("new"), F.lit(None).cast("array<string>").alias("old")),
        F.struct((F.col("n") + 1).alias("n"), F.lit(None).cast("array<string>").alias("new"), F.col("types").alias("old")))).alias("s"))
    def known(side):
        found = F.first(f"s.{side}", ignorenulls=True)
        return F.when(F.size(F.coalesce(found, F.array())) > 0, found).otherwise(F.array(F.lit(UNKNOWN))).alias(f"{side}_line_types")
    met = sides.groupBy("s.n", *MAP_KEYS).agg(known("old"), known("new"))
    return (met.where("old_line_types != new_line_types").join(F.broadcast(dates), "n").where("previous_delivered_on IS NOT NULL")
            .select("delivered_on", "previous_delivered_on", *MAP_KEYS, "old_line_types", "new_line_types"))


def xol_line_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remapped pairs of line code and description at every delivery, with all premium booked under them."""
    changes = line_type_changes(read_table(spark, tables_dir, "xol_map_deliveries"))
    premium = read_table(spark, tables_dir, "xol_premium").groupBy(*MAP_KEYS).agg(
        F.count(F.lit(1)).alias("premium_rows"), money_sum("total_premium_amount").alias("total_premium"))
    return (changes.join(sized_broadcast(materialize(premium)), list(MAP_KEYS), "left")
            .select("delivered_on", "previous_delivered_on", *MAP_KEYS, "old_line_types", "new_line_types",
                    F.coalesce("premium_rows", F.lit(0)).alias("premium_rows"), "total_premium"))


# Reference SQL (DuckDB) for the query above.
XOL_LINE_TYPE_DRIFT_SQL = """
WITH d AS (SELECT delivered_on, lag(delivered_on) OVER (ORDER BY delivered_on) AS previous FROM (SELECT DISTINCT delivered_on FROM xol_map_deliveries)),
p AS (SELECT DISTINCT aslob_code, common_lob_description FROM xol_map_deliveries),
t AS (SELECT delivered_on, aslob_code, common_lob_description,
             coalesce(nullif(list_sort(list(DISTINCT lob_type_code) FILTER (lob_type_code IS NOT NULL)), []), ['Unknown']) AS types
      FROM xol_map_deliveries GROUP BY ALL)
SELECT d.delivered_on, d.previous AS previous_delivered_on, p.aslob_code, p.common_lob_description,
       coalesce(o.types, ['Unknown']) AS old_line_types, coalesce(n.types, ['Unknown']) AS new_line_types,
       (SELECT count(*) FROM xol_premium x WHERE x.aslob_code = p.aslob_code AND x.common_lob_description = p.common_lob_description) AS premium_rows,
       CAST((SELECT sum(total_premium_amount) FROM xol_premium x WHERE x.aslob_code = p.aslob_code AND x.common_lob_description = p.common_lob_description)
            AS DECIMAL(38,4)) AS total_premium
FROM d CROSS JOIN p
LEFT JOIN t n ON n.delivered_on = d.delivered_on AND n.aslob_code = p.aslob_code AND n.common_lob_description = p.common_lob_description
LEFT JOIN t o ON o.delivered_on = d.previous AND o.aslob_code = p.aslob_code AND o.common_lob_description = p.common_lob_description
WHERE d.previous IS NOT NULL AND coalesce(o.types, ['Unknown']) <> coalesce(n.types, ['Unknown'])
"""
