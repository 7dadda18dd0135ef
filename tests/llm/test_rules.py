from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_words,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm import rules
from tillhouse.llm.rules import Rule

# Synthetic texts, keyed by the single quality rule that each deliberately violates.
TEXTS_BY_REJECT_REASON = {
    None: prose(0),
    "too_short": prose(1, 49),
    "repetitive": f"{prose(2, 40)} {prose(3, 79)} {prose(2, 40)}",
    "short_words": " ".join(chr(0x4E00 + i) for i in range(60)),
    "long_words": " ".join(word * 6 for word in generate_words(4, 60)),
    "symbols": prose(5).replace(" ", " | "),
    "shouting": prose(6).upper(),
    "numbers": " ".join(map(str, range(1_000, 1_060))),
    "duplicate_lines": "\n".join([prose(7), *["menu"] * 9]),
}


def test_each_rule_rejects_matching_text_regardless_of_planned_order(spark):
    docs = with_conflicting_columns(
        documents(spark, enumerate(TEXTS_BY_REJECT_REASON.values())), "kept", "n_words"
    )
    result_df = rules.apply_quality_rules(docs, reported=["n_words"])
    rows = sorted(result_df.collect())
    assert [(row.rejected_by, row.kept) for row in rows] == [
        (n, n is None) for n in TEXTS_BY_REJECT_REASON
    ]
    assert rows[1].n_words == 49
    assert_columns_preserved(rows)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_cascade_short_circuits_after_first_rejection(spark):
    div_by_zero_rule = Rule("trap", lambda metric: 1 / metric("n_words") > 1)
    docs = documents(spark, [(1, None), (2, ""), (3, prose(0))])
    result_df = rules.apply_cascade(docs, [rules.TOO_SHORT, div_by_zero_rule])
    assert [row.doc_id for row in result_df.where("kept").collect()] == [3]


def test_orders_rules_by_conditional_selectivity_per_unit_cost():
    candidates = [
        Rule(name, None) for name in ("dear", "twin", "cheap", "idle", "rare")
    ]
    patterns = [
        ([1, 1, 1, 0, 0], 40),
        ([1, 0, 0, 0, 0], 20),
        ([0, 0, 0, 0, 1], 5),
        ([0] * 5, 35),
    ]
    steps = rules.order_rules(candidates, [10.0, 1.1, 1.0, 0.5, 1.0], patterns)
    assert [step.rule.name for step in steps] == [
        "cheap",
        "rare",
        "dear",
        "idle",
        "twin",
    ]
    assert [step.selectivity for step in steps] == [0.4, 5 / 60, 20 / 55, 0, 0]


def test_orders_equivalent_rules_by_measured_cost(spark):
    def slow_predicate(metric):
        count = F.aggregate(
            F.sequence(metric("n_words"), F.lit(200_000)),
            F.lit(0),
            lambda acc, _: acc + 1,
        )
        return (count > 0) & (metric("n_words") < 50)

    docs = documents(spark, [(i, prose(i, i)) for i in range(100)])
    steps = rules.plan_cascade(
        docs, [Rule("laborious", slow_predicate), rules.TOO_SHORT]
    )
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("too_short", 0.5),
        ("laborious", 0),
    ]


def test_window_hash_collisions_are_not_counted_as_repeats(spark):
    # This many windows makes 32-bit hash collisions practically certain.
    docs = documents(spark, [(1, " ".join(map(str, range(300_000))) + " 7 8 9")])
    assert rules.apply_cascade(docs, [], ["n_repeat_words"]).first().n_repeat_words == 6
