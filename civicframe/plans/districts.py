"""District attributes: type, urbanicity, census home language and leaders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions import normalize_name, plain_name, ratio, recode, split_geography
from civicframe.operators.aggregate import majority_value
from civicframe.operators.columns import promote_headers
from civicframe.operators.reshape import split_rows
from civicframe.operators.similar import nearest_names
from civicframe.sources.tables import read_table, work_dir

# Published organisation types (trimmed, case-folded) and their short district type.
DISTRICT_TYPES = {
    "charter district": "Charter",
    "regional school district": "Regional",
    "regional educational service center": "Service Center",
    "technical high school system": "Technical",
    "endowed academy": "Endowed Academy",
}
DEFAULT_DISTRICT_TYPE = "Traditional"
# Census extracts mark an unavailable estimate or margin with this value.
NOT_AVAILABLE = -888888888


def district_type_column(org_type) -> F.Column:
    key = F.lower(F.trim(org_type))
    return recode(key, DISTRICT_TYPES, DEFAULT_DISTRICT_TYPE)


def district_type_frame(districts: DataFrame) -> DataFrame:
    return districts.select("district_code", district_type_column(F.col("org_type")).alias("district_type"))


def district_urbanicity_frame(districts: DataFrame, locales: DataFrame) -> DataFrame:
    # Locale codes are a fixed, tiny lookup: broadcast.
    loc = F.broadcast(locales.select("locale_code", "locale_name", "urbanicity"))
    return districts.select("district_code", "locale_code").join(loc, on="locale_code", how="left").select(
        "district_code", F.col("locale_code").cast("int").alias("locale_code"), "locale_name", "urbanicity"
    )


def parent_urbanicity_frame(districts: DataFrame, locales: DataFrame) -> DataFrame:
    per = district_urbanicity_frame(districts, locales).join(
        districts.select("district_code", "parent_unit").filter(F.col("parent_unit").isNotNull()),
        on="district_code",
        how="inner",
    )
    out = majority_value(per, ["parent_unit"], "urbanicity", votes="n_votes")
    return out.select(
        "parent_unit", F.col("n_rows").cast("long").alias("n_districts"), "urbanicity", "n_votes"
    )


def _dictionary_name(name: str) -> str:
    """Extract field name in dictionary form: lower-case, no ``_`` before a final
    est, moe or pct."""
    return re.sub(r"_(est|moe|pct)$", r"\1", name.lower())


def dictionary_project(df: DataFrame, dictionary: dict[str, str | None]) -> DataFrame:
    """Keep the fields that the dictionary labels, renamed to their label."""
    cols = []
    for c in df.columns:
        label = dictionary.get(_dictionary_name(c))
        if label:
            cols.append(F.col(f"`{c}`").alias(label))
    return df.select(*cols)


def language_table_frame(extract: DataFrame, fields: DataFrame) -> DataFrame:
    """Home-language shares per district, columns chosen by the field dictionary.

    The dictionary is a fixed table of a few dozen field names, the only part
    of this job that reaches the driver, where it becomes the projection.
    """
    dictionary = {r["field"]: r["label"] for r in fields.select("field", "label").collect()}
    projected = dictionary_project(extract, dictionary)
    numeric = [c for c, t in projected.dtypes if t in ("bigint", "int", "double", "float", "smallint")]
    cleaned = projected.withColumns(
        {c: F.when(F.col(c) != NOT_AVAILABLE, F.col(c)) for c in numeric}
    )
    geo = next((c for c in cleaned.columns if c.lower() == "geography"), None)
    if geo is None:
        return cleaned
    district, state = split_geography(F.col(geo))
    rest = [c for c in cleaned.columns if c != geo]
    return cleaned.select(district.alias("district"), state.alias("state"), *rest)


#: Labelled fields of the census extract: the whole number, then the shares.
LANGUAGE_VALUES = ["total_pop", "pct_englishonly", "pct_spanish", "pct_indoeuropean", "pct_asianpacific", "pct_otherlang"]


def language_lines_frame(lines: DataFrame, fields: DataFrame, sep: str = "|") -> DataFrame:
    """Home-language values of extract files as they were delivered, one row per line with data.

    ``lines`` has ``path, file_name, line_no, line``.  Releases name and order their columns differently, and a file may
    hold several headers; a line is read by the nearest header above it.  ``status`` says why a line can't be used:
    ``no header``, another number of ``fields`` than the header, or a ``number`` that is none.  Such a line has no values.
    ``line`` stays as it was.
    """
    labels = {r["field"]: r["label"] for r in fields.where("label is not null").select("field", "label").collect()}  # a fixed table
    tidy = lambda c: F.regexp_replace(F.replace(c, F.lit("\ufeff"), F.lit("")), r"^\s+|\s+$", "")
    cells = lines.withColumn("cells", F.transform(F.split("line", re.escape(sep), -1), tidy)).where((F.size("cells") > 1) | (F.get("cells", F.lit(0)) != ""))
    label = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    named = promote_headers(cells, F.lower(F.get("cells", F.lit(0))) == "geoid", names=lambda c: F.regexp_replace(F.lower(c), "_(est|moe|pct)$", "$1"))
    labelled = F.transform("names", lambda n: F.try_element_at(label, n))
    value = lambda name: F.nullif(F.get("cells", (F.array_position("labels", name) - 1).cast("int")), F.lit(""))
    raw = named.withColumn("labels", labelled).withColumns({name: value(name) for name in ["geography", *LANGUAGE_VALUES]})
    patterns = {name: r"^[+-]?\d+$" if name == "total_pop" else r"^[+-]?(\d+(\.\d*)?|\.\d+)$" for name in LANGUAGE_VALUES}
    odd = F.exists(F.array(*(~F.coalesce(F.col(name).rlike(p), F.lit(True)) for name, p in patterns.items())), lambda x: x)
    status = F.when(F.col("names").isNull(), "no header").when(F.size("names") != F.size("cells"), "fields").when(odd, "number").otherwise("ok")
    ok = raw.withColumn("status", status)
    number = lambda name: F.col(name).try_cast("long" if name == "total_pop" else "double")
    kept = lambda c: F.when(F.col("status") == "ok", c)
    district, state = split_geography(F.col("geography"))
    return ok.select("file_name", "line_no", "status", kept(district).alias("district"), kept(state).alias("state"),
                     *(kept(F.nullif(number(name), F.lit(NOT_AVAILABLE))).alias(name) for name in LANGUAGE_VALUES), "line")


def parent_language_shares_frame(extract: DataFrame, districts: DataFrame) -> DataFrame:
    """Mean English-only and Spanish shares over each unit's districts.

    Per district the share is rounded to hundredths; the mean is taken over
    those whole hundredths, so it rounds exactly.
    """
    d = districts.select(
        F.col("district_code").cast("string").alias("LEAID"), "district_code", "parent_unit"
    ).filter(F.col("parent_unit").isNotNull())
    e = extract.select("LEAID", "EnglishOnly_Pct", "Spanish_Pct").join(d, on="LEAID", how="inner")
    eng = F.rint(F.col("EnglishOnly_Pct"))
    spa = F.rint(F.col("Spanish_Pct"))
    agg = e.groupBy("parent_unit").agg(
        F.count_distinct("district_code").alias("n_districts"),
        F.sum(eng).alias("_eng"), F.count(eng).alias("_neng"),
        F.sum(spa).alias("_spa"), F.count(spa).alias("_nspa"),
    )
    return agg.select(
        "parent_unit",
        F.col("n_districts").cast("long").alias("n_districts"),
        ratio(F.col("_eng"), F.col("_neng") * 100, 2).alias("english_only"),
        ratio(F.col("_spa"), F.col("_nspa") * 100, 2).alias("spanish"),
    )


# Short names of the census language groups and their share columns.
LANGUAGE_GROUPS = {
    "english_only": "EnglishOnly_Pct",
    "spanish": "Spanish_Pct",
    "indo_european": "IndoEuropean_Pct",
    "asian_pacific": "AsianPacific_Pct",
    "other_language": "OtherLang_Pct",
}


def language_parent_shares_strict_frame(extract: DataFrame, districts: DataFrame) -> DataFrame:
    """Mean home-language shares over each unit's districts, null as soon as one district lacks the share.

    A district without a census row lacks every share.
    """
    d = districts.filter(F.col("parent_unit").isNotNull()).select(
        F.col("district_code").cast("string").alias("LEAID"), "district_code", "parent_unit"
    )
    e = d.join(extract.select("LEAID", *LANGUAGE_GROUPS.values()), on="LEAID", how="left")
    points = {name: F.rint(F.col(c)) for name, c in LANGUAGE_GROUPS.items()}
    agg = e.groupBy("parent_unit").agg(
        F.count_distinct("district_code").alias("n_districts"),
        F.count("*").alias("_rows"),
        *[F.when(F.count(v) == F.count("*"), F.sum(v)).alias(name) for name, v in points.items()],
    )
    return agg.select(
        "parent_unit", "n_districts", *[ratio(F.col(name), F.col("_rows") * 100, 2).alias(name) for name in points]
    )


def leader_roster_frame(leaders: DataFrame) -> DataFrame:
    """One row per leader and listed district, split on ``/`` and kept as written."""
    base = leaders.drop(*[c for c in leaders.columns if c.startswith("placeholder")])
    out = split_rows(base, "district_names", "/", name="district_name", position="piece_no")
    return out.select("leader_id", "state", "first_name", "last_name", "title", "piece_no", "district_name")


def attach_leaders_frame(districts: DataFrame, leaders: DataFrame) -> DataFrame:
    """Every roster district with the leader rows whose list names it (same state,
    names equal after tidying and case-folding); unmatched districts keep one row."""
    roster = leader_roster_frame(leaders).filter(F.col("district_name").isNotNull()).select(
        "state", normalize_name(F.col("district_name")).alias("_key"),
        "leader_id", "first_name", "last_name", "title",
    )
    left = districts.select(
        "district_code", "district_name", "state", normalize_name(F.col("district_name")).alias("_key")
    )
    return left.join(roster, on=["state", "_key"], how="left").select(
        "district_code", "district_name", "state", "leader_id", "first_name", "last_name", "title"
    )


#: Short forms in typed district names.
ABBREVIATIONS = {"sd": "school district", "ps": "public schools", "sch": "school", "dist": "district", "reg": "regional"}


def name_crosswalk_frame(contacts: DataFrame, districts: DataFrame, most: int = 2) -> DataFrame:
    """The roster district that each contact's typed name means, allowing ``most`` typing errors.

    ``status`` is ``exact`` or ``close`` when one district of the state is nearest,
    ``ambiguous`` when several are, and ``none`` when no name is near enough.
    """
    plain = lambda df: df.withColumn("plain", plain_name("district_name", ABBREVIATIONS))
    typed, roster = plain(contacts.select("contact_id", "state", "district_name")), plain(districts.select("state", "district_code", "district_name"))
    named = roster.groupBy("state", F.col("plain").alias("known_name")).agg(F.count("*").alias("n"), F.min("district_code").alias("code"))
    meant = (nearest_names(typed, roster, by="state", name="plain", most=most).join(named, ["state", "known_name"])
             .groupBy("state", "plain").agg(F.min("distance").alias("distance"), F.sum("n").alias("n_districts"), F.min("code").alias("district_code")))
    n = F.coalesce("n_districts", F.lit(0))
    return typed.join(meant, ["state", "plain"], "left").select(
        "contact_id", "distance", n.cast("long").alias("n_districts"), F.when(n == 1, F.col("district_code")).alias("district_code"),
        F.when(n == 0, "none").when(n > 1, "ambiguous").when(F.col("distance") == 0, "exact").otherwise("close").alias("status"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def district_name_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """District code of every name in the contact list; names that need a look by hand go to a ``review`` table too."""
    out = work_dir(spark, "district_name_crosswalk")
    contacts = read_table(spark, root, "contact_list")
    name_crosswalk_frame(contacts, read_table(spark, root, "districts")).write.parquet(f"{out}/crosswalk")
    found = spark.read.parquet(f"{out}/crosswalk")
    found.where("district_code is null").join(contacts, "contact_id").write.parquet(f"{out}/review")
    return found


def district_type(spark: SparkSession, root: str) -> DataFrame:
    return district_type_frame(read_table(spark, root, "districts"))


def district_urbanicity(spark: SparkSession, root: str) -> DataFrame:
    return district_urbanicity_frame(read_table(spark, root, "districts"), read_table(spark, root, "locales"))


def parent_urbanicity(spark: SparkSession, root: str) -> DataFrame:
    return parent_urbanicity_frame(read_table(spark, root, "districts"), read_table(spark, root, "locales"))


def language_table(spark: SparkSession, root: str) -> DataFrame:
    return language_table_frame(
        read_table(spark, root, "language_extract"), read_table(spark, root, "language_fields")
    )


def parent_language_shares(spark: SparkSession, root: str) -> DataFrame:
    return parent_language_shares_frame(
        read_table(spark, root, "language_extract"), read_table(spark, root, "districts")
    )


def language_parent_shares_strict(spark: SparkSession, root: str) -> DataFrame:
    return language_parent_shares_strict_frame(
        read_table(spark, root, "language_extract"), read_table(spark, root, "districts")
    )


def leader_roster(spark: SparkSession, root: str) -> DataFrame:
    return leader_roster_frame(read_table(spark, root, "leaders"))


def attach_leaders(spark: SparkSession, root: str) -> DataFrame:
    return attach_leaders_frame(read_table(spark, root, "districts"), read_table(spark, root, "leaders"))
