"""What each new version of a resume changed against the version before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.grouping import positions_in_groups
from driftline.operators.resumes import RESUME_TOPIC
from driftline.sources.tables import MESSAGE_KEY

SINGLE_SECTIONS = ("basic", "resume_info", "contact")
LISTED_SECTIONS = ("work", "education", "language", "certificate", "project", "skill", "training")


def resume_versions(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """(resume_id, version, topic, partition, offset, document) of all versions that are JSON objects.

    A resume's version 0 is its ``stored`` document (id, document) if it has one; its messages follow by arrival.
    """
    sent = messages.where(F.col("topic") == F.lit(RESUME_TOPIC)).dropDuplicates(MESSAGE_KEY)
    sent = sent.select(F.try_variant_get(F.try_parse_json("value"), "$.basic.id", "bigint").alias("resume_id"),
                       F.lit(1).alias("_sent"), "arrival_ts", *MESSAGE_KEY, F.col("value").alias("document"))
    rows = sent.unionByName(stored.select(F.col("id").cast("bigint").alias("resume_id"), F.lit(0).alias("_sent"), "document"),
                            allowMissingColumns=True)
    is_object = F.schema_of_variant(F.try_parse_json("document")).startswith("OBJECT")
    return (positions_in_groups(rows.where(F.col("resume_id").isNotNull() & is_object), ["resume_id"],
                                ["_sent", "arrival_ts", "partition", "offset"], "version")
            .select("resume_id", "version", *MESSAGE_KEY, "document"))


def _fields(entry: Column) -> Column:
    """The non-null fields of an entry as (name, value) in order; none if it is not an object.  Values are JSON text
    with sorted member names."""
    named = F.map_filter(F.try_variant_get(entry, "$", "map<string,variant>"), lambda _, v: ~F.is_variant_null(v))
    pairs = F.transform(F.map_entries(named), lambda e: F.struct(e["key"].alias("name"), F.to_json(e["value"]).alias("value")))
    return F.coalesce(F.array_sort(pairs), F.array().cast("array<struct<name:string,value:string>>"))


def resume_entries(versions: DataFrame) -> DataFrame:
    """(resume_id, version, section, entry_id, at, fields): the entries of every version, ``at`` their place in it.

    Listed sections are keyed by map key or, in a list, by the entry's id or else its place.
    """
    doc = F.col("_doc")
    part = lambda name, kind: F.try_variant_get(doc, f"$.{name}", kind)
    entry = lambda section, key, value: F.struct(F.lit(section).alias("section"), key.alias("entry_id"), _fields(value).alias("fields"))

    def listed(name):
        keyed = F.transform(F.map_entries(part(name, "map<string,variant>")), lambda e: entry(name, e["key"], e["value"]))
        in_order = F.transform(part(name, "array<variant>"), lambda v, i: entry(
            name, F.coalesce(F.try_variant_get(v, "$.id", "string"), i.cast("string")), v))
        return F.coalesce(keyed, in_order, F.array().cast(
            "array<struct<section:string,entry_id:string,fields:array<struct<name:string,value:string>>>>"))

    single = F.array(*[entry(name, F.lit(""), part(name, "variant")) for name in SINGLE_SECTIONS])
    return (versions.select("resume_id", "version", F.parse_json("document").alias("_doc"))
            .select("resume_id", "version", F.posexplode(F.concat(single, *[listed(n) for n in LISTED_SECTIONS])).alias("at", "_e"))
            .select("resume_id", "version", "_e.section", "_e.entry_id", "at", "_e.fields"))


def change_history(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per resume message and entry that it added, removed or edited against the version before.

    The first version of a resume adds all its entries.  ``changed_fields`` names the differing fields of an edited
    entry.  Null fields count as missing, and an entry without any other field as absent; of entries with one id in a
    list the last counts.  Messages without an id and versions that are not JSON objects are passed over.

    Every entry meets its successor by being offered to its own version and to the next, so one grouping compares all
    versions and a resume with many of them is spread over many tasks.
    """
    versions = resume_versions(messages, stored)
    sides = F.explode(F.array(F.struct(F.lit(0).alias("ahead")), F.struct(F.lit(1).alias("ahead"))))
    offered = resume_entries(versions).select("*", sides.alias("_s"))
    side = lambda ahead: F.max(F.when(F.col("_s.ahead") == ahead, F.struct("at", "fields")))["fields"]
    none = F.array().cast("array<struct<name:string,value:string>>")
    compared = (offered.groupBy("resume_id", (F.col("version") + F.col("_s.ahead")).alias("version"), "section", "entry_id")
                .agg(F.coalesce(side(0), none).alias("new"), F.coalesce(side(1), none).alias("old")).where("new != old"))
    change = F.when(F.size("old") == 0, "added").when(F.size("new") == 0, "removed").otherwise("edited")
    differing = F.concat(F.array_except("new", "old"), F.array_except("old", "new"))
    sent = versions.where(F.col("topic").isNotNull()).drop("document")
    return (compared.withColumn("change", change).join(sent, ["resume_id", "version"])
            .select(*MESSAGE_KEY, "resume_id", "section", "entry_id", "change",
                    F.when(F.col("change") == "edited", F.array_sort(F.array_distinct(F.transform(differing, lambda d: d["name"]))))
                    .alias("changed_fields")))
