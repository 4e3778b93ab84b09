"""Superintendent survey: current responses, goal (multi-select) and Likert tables.

Responses are reduced to one current row per respondent with a keyed
``max(struct(...))``: the partial step of the aggregate collapses a
respondent's resubmissions map-side, so only one row per respondent and task
is shuffled.
The tabulations are then single passes of conditional aggregates over the
current rows; only the small aggregated result is reshaped into report
tables.  The codebook (``survey_items``) is a fixed dimension of a few dozen
rows: it is read to the driver to build the aggregate expressions and
broadcast where it is joined.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions import ratio
from civicframe.operators.aggregate import describe_column
from civicframe.operators.windows import rank_by
from civicframe.plans.districts import district_type_column, district_urbanicity_frame
from civicframe.sources.files import sink_csv
from civicframe.sources.tables import read_table, work_dir

ITEM_PATTERN = re.compile(r"^q[0-9]+_[0-9]+$")
SKIPPED = -99
GOALS_BLOCK = "goals"
LIKERT_BLOCKS = ("q8", "q9", "q10")
# Likert response codes and their labels, in scale order.
LEVEL_LABELS = [
    (1, "Helped a lot"),
    (2, "Helped somewhat"),
    (3, "Hindered somewhat"),
    (4, "Hindered a lot"),
    (5, "Not relevant"),
]
HELP_CODES = (1, 2)
HINDER_CODES = (3, 4)
OVERALL = "Overall"
UNKNOWN = "Unknown"
HIGH_SHARE = 0.74


@dataclass(frozen=True)
class Item:
    item: str
    label: str
    block: str
    domain: str | None
    position: int


class Codebook:
    """Survey items in questionnaire order."""

    def __init__(self, items: list[Item]):
        self.items = sorted(items, key=lambda i: (i.position, i.item))

    @classmethod
    def from_entries(cls, entries) -> Codebook:
        """Literal codebook: ``(item, label, block, domain)`` tuples in questionnaire order."""
        return cls([Item(item, label, block, domain, pos) for pos, (item, label, block, domain) in enumerate(entries, 1)])

    @classmethod
    def from_frame(cls, df: DataFrame) -> Codebook:
        rows = df.select("item", "label", "block", "domain", "position").collect()
        return cls([Item(r["item"], r["label"], r["block"], r["domain"], int(r["position"])) for r in rows])

    def block(self, name: str) -> list[Item]:
        return [i for i in self.items if i.block == name]

    def blocks(self, names) -> list[str]:
        present = [b for b in dict.fromkeys(i.block for i in self.items) if b in names]
        return present

    def likert(self) -> list[Item]:
        return [i for i in self.items if i.block in LIKERT_BLOCKS]

    def domains(self, items: list[Item]) -> list[str]:
        return [d for d in dict.fromkeys(i.domain for i in items) if d is not None]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i.item, i.label, i.block, i.domain, i.position) for i in self.items],
            "item string, label string, block string, domain string, position int",
        )


def item_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if ITEM_PATTERN.match(c)]


# A missing item reads after every code when item values are compared as text.
MISSING_TEXT = "~"


def item_text(items: list[str]) -> Column:
    """Item values as text in column order, the last tie-breaker between rows."""
    return F.array(*[F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)) for c in items])


def current_responses(responses: DataFrame) -> DataFrame:
    """One current row per respondent, skipped answers (-99) as null.

    The current row has the latest ``submitted_at``, then the latest
    ``received_at``, then the item values read as text in column order, last.
    Exact repeats cannot change a maximum, so they count once.
    """
    items = item_columns(responses)
    text = item_text(items)
    best = F.max(
        F.struct(
            F.col("submitted_at").alias("s"),
            F.col("received_at").alias("r"),
            text.alias("t"),
            F.col("district_code").alias("district_code"),
            F.col("state").alias("state"),
            *[F.col(c).alias(c) for c in items],
        )
    )
    reduced = responses.groupBy("respondent_id").agg(best.alias("_c"))
    return reduced.select(
        "respondent_id",
        F.col("_c.district_code").alias("district_code"),
        F.col("_c.state").alias("state"),
        F.col("_c.s").alias("submitted_at"),
        *[F.when(F.col(f"_c.{c}") != SKIPPED, F.col(f"_c.{c}")).alias(c) for c in items],
    )


def _answered(c: Column) -> Column:
    return F.coalesce(c.between(1, 5), F.lit(False))


def _codes(c: Column, codes) -> Column:
    return F.coalesce(c.isin(list(codes)), F.lit(False))


def _count_where(pred: Column) -> Column:
    return F.sum(pred.cast("long"))


def _rows(spark_df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into rows through an array of structs."""
    return spark_df.select(F.inline(F.array(*structs)))


# ---------------------------------------------------------------------------
# Goals (multi-select, 0/1 per option)


def goal_frequency_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    goals = book.block(GOALS_BLOCK)
    agg = cur.agg(
        F.count(F.lit(1)).alias("respondents"),
        *[_count_where(F.col(g.item) == 1).alias(g.item) for g in goals],
    )
    rows = _rows(
        agg,
        [
            F.struct(F.lit(g.item).alias("item"), F.lit(g.label).alias("label"),
                     F.lit(g.position).alias("position"), F.col(g.item).alias("n"),
                     F.col("respondents").alias("respondents"))
            for g in goals
        ],
    )
    return rows.select(
        "item", "label", F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        ratio(F.coalesce(F.col("n"), F.lit(0)), F.col("respondents"), 2).alias("share"),
    )


def goals_chosen(cur: DataFrame, book: Codebook) -> Column:
    """Options chosen by a respondent; null when any of them is missing."""
    out = None
    for g in book.block(GOALS_BLOCK):
        c = F.col(g.item)
        v = F.when(c.isNotNull(), (c == 1).cast("int"))
        out = v if out is None else out + v
    return out


def goal_selection_summary_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    chosen = cur.select(goals_chosen(cur, book).alias("n_chosen")).filter(F.col("n_chosen").isNotNull())
    stats = chosen.agg(*describe_column(F.col("n_chosen"), 2))
    return stats.select(
        F.col("n").cast("long").alias("n"), "mean", "sd", "median",
        F.col("min").cast("int").alias("min"), F.col("max").cast("int").alias("max"),
        F.col("range").cast("int").alias("range"),
    )


def goal_selection_histogram_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    chosen = cur.select("respondent_id", goals_chosen(cur, book).alias("n_chosen")).filter(
        F.col("n_chosen").isNotNull()
    )
    return chosen.groupBy("n_chosen").agg(F.count_distinct("respondent_id").alias("respondents")).select(
        F.col("n_chosen").cast("int").alias("n_chosen"), F.col("respondents").cast("long").alias("respondents")
    )


def _goal_rates_by(cur: DataFrame, book: Codebook, by: str) -> DataFrame:
    goals = book.block(GOALS_BLOCK)
    agg = cur.groupBy(by).agg(
        F.count(F.lit(1)).alias("respondents"),
        *[_count_where(F.col(g.item) == 1).alias(g.item) for g in goals],
    )
    rows = agg.select(
        by, "respondents",
        F.inline(F.array(*[
            F.struct(F.lit(g.item).alias("item"), F.lit(g.label).alias("label"), F.col(g.item).alias("n"))
            for g in goals
        ])),
    )
    return rows.select(
        "item", "label", by,
        F.col("respondents").cast("long").alias("respondents"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        ratio(F.coalesce(F.col("n"), F.lit(0)), F.col("respondents"), 2).alias("share"),
    )


def goal_crosstab_by_state_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    return _goal_rates_by(cur, book, "state").select("item", "label", "state", "respondents", "n", "share")


def respondent_urbanicity(cur: DataFrame, districts: DataFrame, locales: DataFrame) -> DataFrame:
    """Urbanicity of each respondent's district; ``Unknown`` when a link is missing."""
    d = districts.select("district_code", "locale_code")
    loc = F.broadcast(locales.select("locale_code", "urbanicity"))
    j = cur.join(d, on="district_code", how="left").join(loc, on="locale_code", how="left")
    return j.withColumn("urbanicity", F.coalesce(F.col("urbanicity"), F.lit(UNKNOWN))).drop("locale_code")


def goals_by_urbanicity_frame(cur: DataFrame, book: Codebook, districts: DataFrame, locales: DataFrame) -> DataFrame:
    with_u = respondent_urbanicity(cur, districts, locales)
    return _goal_rates_by(with_u, book, "urbanicity").select("item", "urbanicity", "respondents", "n", "share")


def respondent_total(cur: DataFrame) -> Column:
    """Number of current respondents, as a scalar subquery: computed once by
    a partial count and used as a value, with no join or window."""
    return cur.select(F.count(F.lit(1))).scalar()


def choice_sets(cur: DataFrame, book: Codebook) -> DataFrame:
    """Respondents per exact set of chosen goals; ``chosen`` holds the
    0-based questionnaire positions of the goals, ascending.

    A hash aggregate keyed by the set: its partial step leaves at most one row
    per distinct set and task, so a few hundred rows move for nine goals
    however many respondents there are; every pair and combination table is
    computed from this small table.
    """
    positions = F.array(*[F.when(F.col(g.item) == 1, F.lit(i)) for i, g in enumerate(book.block(GOALS_BLOCK))])
    chosen = F.filter(positions, lambda p: p.isNotNull())
    return cur.groupBy(chosen.alias("chosen")).agg(F.count(F.lit(1)).alias("n"))


def _pair_counts(cur: DataFrame, book: Codebook) -> DataFrame:
    """Respondents choosing both options of every ordered pair (k*k rows),
    with each option's total and all respondents, from the choice sets."""
    goals = book.block(GOALS_BLOCK)
    sets = choice_sets(cur, book)
    pairs = (
        sets.select("n", "chosen", F.explode("chosen").alias("a"))
        .select("n", "a", F.explode("chosen").alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
    )
    grid = cur.sparkSession.createDataFrame(
        [(i, j, a.item, b.item, a.label, b.label) for i, a in enumerate(goals) for j, b in enumerate(goals)],
        "a int, b int, item_a string, item_b string, label_a string, label_b string",
    )
    full = F.broadcast(grid).join(pairs, on=["a", "b"], how="left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    # The grid has one row per pair of codebook goals: the window is over that.
    diag = F.max(F.when(F.col("a") == F.col("b"), F.col("n"))).over(Window.partitionBy("a"))
    return full.select(
        "item_a", "item_b", "label_a", "label_b", "a", "b", "n", diag.alias("n_a"),
        respondent_total(cur).cast("long").alias("respondents"),
    )


def goal_cooccurrence_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    return _pair_counts(cur, book).select("item_a", "item_b", "label_a", "label_b", "n")


def goal_cooccurrence_share_frame(cur: DataFrame, book: Codebook, threshold: float = HIGH_SHARE) -> DataFrame:
    p = _pair_counts(cur, book)
    share = ratio(F.col("n"), F.col("respondents"), 2)
    return p.select("item_a", "item_b", share.alias("share"), (share > threshold).alias("high"))


def goal_conditional_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    p = _pair_counts(cur, book)
    return p.select("item_a", "item_b", ratio(F.col("n"), F.col("n_a"), 2).alias("p_b_given_a"))


def goal_combinations_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    """Each exact set of goals chosen together, labels joined by `` + `` in
    questionnaire order.  Respondents who chose none have no row but stay in
    the base."""
    labels = F.array(*[F.lit(g.label) for g in book.block(GOALS_BLOCK)])
    sets = choice_sets(cur, book).filter(F.size("chosen") > 0)
    combo = F.array_join(F.transform("chosen", lambda p: F.element_at(labels, p + 1)), " + ")
    return sets.select(
        combo.alias("combination"), F.size("chosen").cast("int").alias("n_goals"),
        F.col("n").cast("long").alias("n"), ratio(F.col("n"), respondent_total(cur), 3).alias("share"),
    )


# ---------------------------------------------------------------------------
# Likert items (codes 1-5; 5 is "not relevant")


def likert_block_completion_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    blocks = book.blocks(LIKERT_BLOCKS)
    done = {}
    for b in blocks:
        cond = None
        for i in book.block(b):
            a = _answered(F.col(i.item))
            cond = a if cond is None else cond & a
        done[b] = cond
    all_done = None
    any_done = None
    for b in blocks:
        all_done = done[b] if all_done is None else all_done & done[b]
        any_done = done[b] if any_done is None else any_done | done[b]
    scopes = [(b, done[b]) for b in blocks] + [("all", all_done), ("any", any_done)]
    agg = cur.agg(*[_count_where(c).alias(f"_s_{s}") for s, c in scopes])
    return _rows(agg, [
        F.struct(F.lit(s).alias("scope"), F.coalesce(F.col(f"_s_{s}"), F.lit(0)).cast("long").alias("respondents"))
        for s, _ in scopes
    ])


def answers_long(cur: DataFrame, items: list[Item]) -> DataFrame:
    """``(respondent_id, item, value)`` for the given items, null cells kept."""
    return cur.select(
        "respondent_id",
        F.inline(F.array(*[F.struct(F.lit(i.item).alias("item"), F.col(i.item).cast("int").alias("value")) for i in items])),
    )


def _item_stats(cur: DataFrame, book: Codebook) -> DataFrame:
    """Per Likert item: answers per code, all answers, and the count and sum of codes 1-4.

    The responses are read long (one row per respondent and item) and grouped
    by item; the partial aggregate leaves one row per item and task.
    """
    items = book.likert()
    v = F.col("value")
    stats = answers_long(cur, items).groupBy("item").agg(
        F.array(*[_count_where(v == code) for code, _ in LEVEL_LABELS]).alias("by_code"),
        _count_where(_answered(v)).alias("base"),
        _count_where(F.coalesce(v.between(1, 4), F.lit(False))).alias("n4"),
        F.sum(F.when(v.between(1, 4), v)).cast("long").alias("s4"),
    )
    codes = F.broadcast(book.frame(cur.sparkSession).filter(F.col("item").isin([i.item for i in items])))
    return codes.join(stats, on="item", how="left").select(
        "item", "label", "block", "domain", "position",
        F.coalesce(F.col("by_code"), F.array(*[F.lit(0).cast("long") for _ in LEVEL_LABELS])).alias("by_code"),
        F.coalesce(F.col("base"), F.lit(0)).cast("long").alias("base"),
        F.coalesce(F.col("n4"), F.lit(0)).cast("long").alias("n4"),
        "s4",
    )


def item_counts_from_stats(stats: DataFrame) -> DataFrame:
    items = stats.select(F.lit("item").alias("level"), F.col("item").alias("scope"), "block", F.col("base").alias("n"))
    blocks = stats.groupBy("block").agg(F.max("base").alias("n")).select(
        F.lit("block").alias("level"), F.col("block").alias("scope"), "block", "n"
    )
    return items.unionByName(blocks)


def frequency_from_stats(stats: DataFrame) -> DataFrame:
    levels = F.array(*[F.struct(F.lit(code).alias("code"), F.lit(lbl).alias("level_label")) for code, lbl in LEVEL_LABELS])
    per = stats.select("item", "label", "position", "by_code", "base", F.posexplode(levels).alias("_pos", "_lvl"))
    n = F.element_at(F.col("by_code"), F.col("_pos") + 1)
    return per.select(
        "item", "label", F.col("position").cast("int").alias("position"),
        F.col("_lvl.code").cast("int").alias("code"), F.col("_lvl.level_label").alias("level_label"),
        n.alias("n"), "base", ratio(n, F.col("base"), 2).alias("share"),
    )


def means_from_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        "item", "block", "domain", "label", F.col("position").cast("int").alias("position"),
        F.col("n4").alias("n"), ratio(F.col("s4"), F.col("n4"), 2).alias("mean"),
    )


def ranking_from_stats(stats: DataFrame) -> DataFrame:
    """Rank 1 is the highest mean (the most hindering item); ties follow
    questionnaire order.  The windows run over one row per item."""
    means = means_from_stats(stats)
    ranked = rank_by(means, "mean", "position", name="rank_overall")
    ranked = rank_by(ranked, "mean", "position", by=["block"], name="rank_in_block")
    return ranked.select(
        "item", "block", "label", "mean",
        F.col("rank_overall").cast("int").alias("rank_overall"),
        F.col("rank_in_block").cast("int").alias("rank_in_block"),
    )


def likert_item_counts_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    return item_counts_from_stats(_item_stats(cur, book))


def likert_frequency_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    return frequency_from_stats(_item_stats(cur, book))


def likert_mean_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    return means_from_stats(_item_stats(cur, book))


def likert_ranking_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    return ranking_from_stats(_item_stats(cur, book))


def _polarity_columns(items: list[Item]) -> tuple[Column, Column, Column]:
    answered = helps = hinders = None
    for i in items:
        c = F.col(i.item)
        a, h, d = _answered(c).cast("int"), _codes(c, HELP_CODES).cast("int"), _codes(c, HINDER_CODES).cast("int")
        answered = a if answered is None else answered + a
        helps = h if helps is None else helps + h
        hinders = d if hinders is None else hinders + d
    return answered, helps, hinders


def respondent_polarity(cur: DataFrame, book: Codebook) -> DataFrame:
    """Per respondent and scope (each domain, and all items with ``overall``
    true): answers, helps (codes 1, 2) and hinders (codes 3, 4), kept only
    where the respondent answered something in the scope.  A projection of
    the current responses: no shuffle."""
    items = book.likert()
    scopes = [(d, False, [i for i in items if i.domain == d]) for d in book.domains(items)]
    scopes.append((OVERALL, True, items))
    structs = []
    for name, overall, its in scopes:
        a, h, d = _polarity_columns(its)
        structs.append(F.struct(
            F.lit(name).alias("scope"), F.lit(overall).alias("overall"),
            a.alias("answered"), h.cast("int").alias("helps"), d.cast("int").alias("hinders"),
        ))
    return cur.select("respondent_id", F.inline(F.array(*structs))).filter(F.col("answered") > 0)


def per_respondent_from_polarity(pol: DataFrame) -> DataFrame:
    return pol.filter(F.col("overall")).select(
        "respondent_id", "helps", "hinders", (F.col("helps") + F.col("hinders")).cast("int").alias("total")
    )


def by_domain_from_polarity(pol: DataFrame) -> DataFrame:
    agg = pol.groupBy("scope").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("helps").alias("_h"), F.sum("hinders").alias("_d")
    )
    return agg.select(
        "scope", F.col("respondents").cast("long").alias("respondents"),
        ratio(F.col("_h"), F.col("respondents"), 0).alias("mean_helps"),
        ratio(F.col("_d"), F.col("respondents"), 0).alias("mean_hinders"),
    )


def distribution_from_polarity(pol: DataFrame) -> DataFrame:
    per = per_respondent_from_polarity(pol)
    agg = per.groupBy("total").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("helps").alias("_h"), F.sum("hinders").alias("_d")
    )
    return agg.select(
        F.col("total").cast("int").alias("total"), F.col("respondents").cast("long").alias("respondents"),
        ratio(F.col("_h"), F.col("respondents"), 0).alias("mean_helps"),
        ratio(F.col("_d"), F.col("respondents"), 0).alias("mean_hinders"),
    )


def distribution_by_domain_from_polarity(pol: DataFrame, include_zeros: bool = False) -> DataFrame:
    """Per domain and total: each mean leaves out respondents whose count is 0
    (0 when none remain), so helps + hinders may exceed the total."""
    per = pol.filter(~F.col("overall")).withColumn("total", F.col("helps") + F.col("hinders")).filter(F.col("total") != 0)
    if include_zeros:
        nh, nd = F.count(F.lit(1)), F.count(F.lit(1))
    else:
        nh, nd = _count_where(F.col("helps") != 0), _count_where(F.col("hinders") != 0)
    agg = per.groupBy("scope", "total").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.sum("helps").alias("_h"), nh.alias("_nh"), F.sum("hinders").alias("_d"), nd.alias("_nd"),
    )
    return agg.select(
        F.col("scope").alias("domain"), F.col("total").cast("int").alias("total"),
        F.col("respondents").cast("long").alias("respondents"),
        F.coalesce(ratio(F.col("_h"), F.col("_nh"), 0), F.lit(0.0)).alias("mean_helps"),
        F.coalesce(ratio(F.col("_d"), F.col("_nd"), 0), F.lit(0.0)).alias("mean_hinders"),
    )


def polarity_per_respondent_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    return per_respondent_from_polarity(respondent_polarity(cur, book))


def polarity_by_domain_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    return by_domain_from_polarity(respondent_polarity(cur, book))


def polarity_distribution_frame(cur: DataFrame, book: Codebook) -> DataFrame:
    return distribution_from_polarity(respondent_polarity(cur, book))


def polarity_distribution_by_domain_frame(cur: DataFrame, book: Codebook, include_zeros: bool = False) -> DataFrame:
    return distribution_by_domain_from_polarity(respondent_polarity(cur, book), include_zeros)


def likert_by_district_type_frame(cur: DataFrame, book: Codebook, districts: DataFrame) -> DataFrame:
    d = districts.select("district_code", "org_type", F.lit(True).alias("_known"))
    typed = cur.join(d, on="district_code", how="left").withColumn(
        "district_type",
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN)).otherwise(district_type_column(F.col("org_type"))),
    )
    items = book.likert()
    aggs = []
    for i in items:
        c = F.col(i.item)
        aggs.append(_count_where(F.coalesce(c.between(1, 4), F.lit(False))).alias(f"{i.item}__n"))
        aggs.append(F.sum(F.when(c.between(1, 4), c)).alias(f"{i.item}__s"))
    agg = typed.groupBy("district_type").agg(*aggs)
    rows = agg.select("district_type", F.inline(F.array(*[
        F.struct(F.lit(i.item).alias("item"), F.col(f"{i.item}__n").alias("n"), F.col(f"{i.item}__s").alias("s"))
        for i in items
    ])))
    return rows.select(
        "item", "district_type", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        ratio(F.col("s"), F.col("n"), 2).alias("mean"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, Codebook]:
    cur = current_responses(read_table(spark, root, "survey_responses"))
    return cur, Codebook.from_frame(read_table(spark, root, "survey_items"))


def goal_frequency(spark, root):
    return goal_frequency_frame(*_inputs(spark, root))


def goal_selection_summary(spark, root):
    return goal_selection_summary_frame(*_inputs(spark, root))


def goal_selection_histogram(spark, root):
    return goal_selection_histogram_frame(*_inputs(spark, root))


def goal_crosstab_by_state(spark, root):
    return goal_crosstab_by_state_frame(*_inputs(spark, root))


def goal_cooccurrence(spark, root):
    return goal_cooccurrence_frame(*_inputs(spark, root))


def goal_cooccurrence_share(spark, root):
    return goal_cooccurrence_share_frame(*_inputs(spark, root))


def goal_conditional(spark, root):
    return goal_conditional_frame(*_inputs(spark, root))


def goal_combinations(spark, root):
    return goal_combinations_frame(*_inputs(spark, root))


def goals_by_urbanicity(spark, root):
    cur, book = _inputs(spark, root)
    return goals_by_urbanicity_frame(cur, book, read_table(spark, root, "districts"), read_table(spark, root, "locales"))


def likert_block_completion(spark, root):
    return likert_block_completion_frame(*_inputs(spark, root))


def likert_item_counts(spark, root):
    return likert_item_counts_frame(*_inputs(spark, root))


def likert_frequency(spark, root):
    return likert_frequency_frame(*_inputs(spark, root))


def likert_mean(spark, root):
    return likert_mean_frame(*_inputs(spark, root))


def likert_ranking(spark, root):
    return likert_ranking_frame(*_inputs(spark, root))


def polarity_per_respondent(spark, root):
    return polarity_per_respondent_frame(*_inputs(spark, root))


def polarity_by_domain(spark, root):
    return polarity_by_domain_frame(*_inputs(spark, root))


def polarity_distribution(spark, root):
    return polarity_distribution_frame(*_inputs(spark, root))


def polarity_distribution_by_domain(spark, root):
    return polarity_distribution_by_domain_frame(*_inputs(spark, root))


def likert_by_district_type(spark, root):
    cur, book = _inputs(spark, root)
    return likert_by_district_type_frame(cur, book, read_table(spark, root, "districts"))


GOAL_TABLES = {
    "goal_frequency": goal_frequency_frame,
    "goal_selection_summary": goal_selection_summary_frame,
    "goal_selection_histogram": goal_selection_histogram_frame,
    "goal_crosstab_by_state": goal_crosstab_by_state_frame,
    "goal_cooccurrence": goal_cooccurrence_frame,
    "goal_cooccurrence_share": goal_cooccurrence_share_frame,
    "goal_conditional": goal_conditional_frame,
    "goal_combinations": goal_combinations_frame,
}
LIKERT_TABLES = {
    "likert_block_completion": likert_block_completion_frame,
    "likert_item_counts": likert_item_counts_frame,
    "likert_frequency": likert_frequency_frame,
    "likert_mean": likert_mean_frame,
    "likert_ranking": likert_ranking_frame,
    "polarity_per_respondent": polarity_per_respondent_frame,
    "polarity_by_domain": polarity_by_domain_frame,
    "polarity_distribution": polarity_distribution_frame,
    "polarity_distribution_by_domain": polarity_distribution_by_domain_frame,
}


# Report tables with a row per respondent grow with the survey; they are
# written as ordinary multi-part CSV folders.  Every other report table has a
# size fixed by the questionnaire (items, levels, goal pairs and sets) or by
# the number of states, and is gathered into one part file for publishing.
PER_RESPONDENT_TABLES = frozenset({"polarity_per_respondent"})


def likert_section(spark: SparkSession, cur: DataFrame, book: Codebook, out: str) -> dict[str, DataFrame]:
    """All Likert tables, built from two intermediates written once: the
    per-item statistics and the per-respondent help/hinder counts."""
    _item_stats(cur, book).write.mode("overwrite").parquet(f"{out}/_item_stats")
    respondent_polarity(cur, book).write.mode("overwrite").parquet(f"{out}/_polarity")
    stats = spark.read.parquet(f"{out}/_item_stats")
    pol = spark.read.parquet(f"{out}/_polarity")
    return {
        "likert_block_completion": likert_block_completion_frame(cur, book),
        "likert_item_counts": item_counts_from_stats(stats),
        "likert_frequency": frequency_from_stats(stats),
        "likert_mean": means_from_stats(stats),
        "likert_ranking": ranking_from_stats(stats),
        "polarity_per_respondent": per_respondent_from_polarity(pol),
        "polarity_by_domain": by_domain_from_polarity(pol),
        "polarity_distribution": distribution_from_polarity(pol),
        "polarity_distribution_by_domain": distribution_by_domain_from_polarity(pol),
    }


def goals_section(spark: SparkSession, cur: DataFrame, book: Codebook, out: str) -> dict[str, DataFrame]:
    """All goal tables from the current responses."""
    return {name: build(cur, book) for name, build in GOAL_TABLES.items()}


def write_report(spark: SparkSession, responses: DataFrame, book: Codebook, section, out: str) -> DataFrame:
    """Write every table of a report section from one materialised copy of the
    current responses; return ``(table, n_rows, path)`` read back from the output
    in a single job.  ``section(spark, cur, book, out)`` gives the tables."""
    cur_path = f"{out}/_current_responses"
    current_responses(responses).write.mode("overwrite").parquet(cur_path)
    cur = spark.read.parquet(cur_path)
    paths = {}
    for name, table in section(spark, cur, book, out).items():
        paths[name] = f"{out}/{name}"
        sink_csv(table, paths[name], single_file=name not in PER_RESPONDENT_TABLES)
    written = spark.read.option("header", True).csv(list(paths.values()))
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    counts = written.select(folder.alias("table")).groupBy("table").agg(F.count(F.lit(1)).alias("n_rows"))
    index = spark.createDataFrame(list(paths.items()), "table string, path string")
    return index.join(counts, on="table", how="left").select(
        "table", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"), "path"
    )


def goals_report(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "goals_report")
    book = Codebook.from_frame(read_table(spark, root, "survey_items"))
    return write_report(spark, read_table(spark, root, "survey_responses"), book, goals_section, out)


def likert_report(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "likert_report")
    book = Codebook.from_frame(read_table(spark, root, "survey_items"))
    return write_report(spark, read_table(spark, root, "survey_responses"), book, likert_section, out)


def survey_representativeness_frame(current: DataFrame, districts: DataFrame, locales: DataFrame) -> DataFrame:
    """Coverage of the roster by state and urbanicity, with the weight that evens out response.

    ``current`` has one row per respondent; those outside the roster are left out.
    Respondents are counted per district before they meet the roster.
    """
    answers = current.groupBy("district_code").agg(F.count("*").alias("_answers"))
    strata = (
        districts.select("district_code", "state")
        .join(district_urbanicity_frame(districts, locales), on="district_code")
        .join(answers, on="district_code", how="left")
        .groupBy("state", F.coalesce("urbanicity", F.lit("Unknown")).alias("urbanicity"))
        .agg(
            F.count("*").alias("n_districts"),
            F.coalesce(F.sum("_answers"), F.lit(0)).alias("n_respondents"),
            F.count("_answers").alias("n_responding"),
        )
    )
    everywhere = Window.partitionBy(F.lit(0))  # one row per state and urbanicity
    roster_share = F.col("n_districts") / F.sum("n_districts").over(everywhere)
    answer_share = F.try_divide(F.col("n_respondents"), F.sum("n_respondents").over(everywhere))
    return strata.select(
        "*",
        (F.col("n_responding") / F.col("n_districts")).alias("response_rate"),
        F.try_divide(roster_share, answer_share).alias("weight"),
    )


def survey_representativeness(spark: SparkSession, root: str) -> DataFrame:
    """How well current respondents cover the roster's districts."""
    current = current_responses(read_table(spark, root, "survey_responses"))
    return survey_representativeness_frame(current, read_table(spark, root, "districts"), read_table(spark, root, "locales"))
