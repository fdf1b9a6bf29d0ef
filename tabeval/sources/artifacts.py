"""Result, cycle and scorecard files of experiment folders as one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATH = r"([^/]+)/(?:cycles/([^/]+)/)?(results|cycle_summary|scorecard)\.json$"


def whole_json(text: Column) -> Column:
    """``text`` as a variant if all of it is one JSON value, else null.

    The parser ignores what follows a value. Only a text that is one value and nothing more fits both
    into a list and into an object.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_list.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


def scan_artifacts(files: DataFrame) -> DataFrame:
    """One row per JSON object in files given as ``path`` and ``content``; unreadable ones give a row with ``corrupt_record``.

    Result files hold a list of objects, the others one object. List entries that are no objects give
    no row but keep their place in the count of ``item``.
    """
    def part(group: int) -> Column:
        return F.nullif(F.regexp_extract("path", PATH, group), F.lit(""))

    kind = F.when(part(3) == "results", "result").when(part(3) == "cycle_summary", "cycle").otherwise(part(3))
    read = files.select("path", "content", part(1).alias("experiment_id"), kind.alias("kind"), part(2).alias("cycle_id"),
                        whole_json(F.col("content")).alias("_json"))
    shape = F.schema_of_variant("_json")
    is_result = F.col("kind") == "result"
    items = (F.when(is_result & shape.startswith("ARRAY"), F.try_variant_get("_json", "$", "array<variant>"))
             .when(~is_result & shape.startswith("OBJECT"), F.array("_json")))
    rows = read.withColumn("_items", items).select("*", F.posexplode_outer("_items").alias("item", "_item"))
    unreadable = F.col("_items").isNull()
    rows = rows.where(unreadable | F.schema_of_variant("_item").startswith("OBJECT"))

    def field(name: str, type_: str, of: Column) -> Column:
        return F.when(of, F.try_variant_get("_item", f"$.{name}", type_)).alias(name)

    scorecard = F.col("kind") == "scorecard"
    return rows.select("path", F.coalesce("item", F.lit(0)).alias("item"), "experiment_id", "kind", "cycle_id",
                       field("candidate_id", "string", is_result), field("objective_score", "double", is_result),
                       field("completion_marker", "string", F.col("kind") == "cycle"),
                       field("overall", "int", scorecard), field("grade", "string", scorecard),
                       F.when(unreadable, F.col("content")).alias("corrupt_record"))
