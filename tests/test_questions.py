"""Tests for parsing and answering natural-language questions, using hand-written rows."""

import pytest

from freightmart.operators.questions import answer_question, parse_question
from freightmart.plans.analysis import Desk
from freightmart.plans.model import CostModel
from freightmart.queries import finance
from tests.builders import (
    charge,
    make_uk_leg_payload,
    make_raw_rows,
    make_rail_payload,
    write_folder,
)
from tests.compare import rows_of, sorted_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    legs = [
        make_uk_leg_payload(equipment_type="Flat", carrier_name="Abe"),
        make_uk_leg_payload(
            equipment_type="Flat",
            carrier_name="Bee",
            order_weight_t="5",
            purchase_cost="300",
            delivery_city="Far",
        ),
        make_uk_leg_payload(
            delivery_date_start="2025-12-01", small_coil_test="Exclude"
        ),
    ]
    ore_payload = make_rail_payload(
        commodity="Ore", date_delivered="2025-05-01", total_excl_cancellation="600"
    )
    return write_folder(
        tmp_path_factory.mktemp("input"),
        raw_rail=make_raw_rows(
            "rail", "a", [make_rail_payload(commodity="COIL"), ore_payload]
        ),
        raw_road_uk=make_raw_rows("road_uk", "a", legs),
        raw_road_eu=make_raw_rows(
            "road_eu", "a", [charge(charter_haulier_name="Rail Logistics (2025) & Co.")]
        ),
    )


@pytest.fixture(scope="module")
def desk(spark, folder) -> Desk:
    return Desk(CostModel(spark, folder))


@pytest.mark.parametrize(
    ("question", "expected"),
    [
        ("What's our total spend?", [(5300,)]),
        (
            "Cost last month, split by rail and UK road",
            [("2025-06", "rail", 3000), ("2025-06", "road_uk", 700)],
        ),
        (
            "Which 2 lanes have the highest cost per tonne?",
            [("Hafen → Works", 50), ("Works → Far", 60)],
        ),
        ("bottom 1 carrier by cost per load", [("Bee", 300)]),
        (
            "Show mean utilisation per load by vehicle type.",
            [(None, 80), ("FLAT", 62.5), ("WAGON", 80)],
        ),
        ("Where do we pay for trips under 25.5% utilised?", [("Works → Far", 300, 1)]),
        (
            "European road cost per tonne versus rail, for coil",
            [("rail", "Coil", 5), ("road_eu", None, 50)],
        ),
        (
            "Average cost by rail in May 2025 and June 2025",
            [("2025-05", 600), ("2025-06", 3000)],
        ),
        ("How many loads were under-utilised?", [(1,)]),
        ("How many tonnes of ore?", [(600,)]),
        (
            "Domestic against cross-border loads in 2025-06",
            [("Cross-border", 1), ("Domestic", 3)],
        ),
        ("What did we spend in 2025?", [(5300,)]),
        ("What did we spend in 2024?", [(None,)]),
        ("Cost from April 2025 to July 2025", [(5300,)]),
        ("What is the total road cost?", [(1700,)]),
        ("Cost of rail versus road", [("Rail", 3600), ("Road", 1700)]),
        ("WHAT DID WE SPEND WITH ABE?", [(400,)]),
        ("What did we spend with rail logistics (2025) & co.?", [(1000,)]),
        ("Loads with Abe and Bee in 2025", [("Abe", 1), ("Bee", 1)]),
        ("What did we spend on Works → Far?", [(300,)]),
        ("How many tonnes from works to yard?", [(1200,)]),
    ],
)
def test_returns_expected_answer(desk, question, expected):
    assert sorted_rows(desk.ask([question])[0][1]) == expected


@pytest.mark.parametrize(
    ("question", "expected"),
    [
        ("Top 3 carriers by loads with cost", ["Rail Co", "Abe", "Bee"]),
        ("Cost of the 2 lanes with the fewest loads", ["Hafen → Works", "Works → Far"]),
        (
            "Which lanes cost the least?",
            ["Works → Far", "Works → Town", "Hafen → Works", "Works → Yard"],
        ),
        ("Show the top 10 anomalies", ["R1_COST_PER_TONNE_SPIKE", "R4_UNDER_UTILISED"]),
        ("Top 1 anomalies by road in 2025", ["R4_UNDER_UTILISED"]),
    ],
)
def test_returns_expected_ranking(desk, question, expected):
    assert [row[0] for row in rows_of(desk.ask([question])[0][1])] == expected


def test_ranking_without_limit_returns_all_rows(spark):
    monthly_costs_df = spark.range(1, 13).selectExpr(
        "printf('2025-%02d', id) AS financial_period",
        "id AS cost_gbp",
        "true AS include_flag",
    )
    ranked_df = answer_question(
        monthly_costs_df, parse_question("Which months had the highest cost?")
    )
    assert [cost for _, cost in rows_of(ranked_df)] == list(range(12, 0, -1))


@pytest.mark.parametrize(
    ("question", "complaint"),
    [
        ("cost except rail", ": except"),
        ("What did we spend with Nobody?", ": nobody"),
        ("What did we spend with ??", ": with"),
        ("How many tonnes of ore by UK road?", "no commodity"),
        ("Which 5 loads cost the most?", "what to rank"),
        ("Which carriers have the highest and lowest cost?", "both ends"),
        ("Top 5 loads by cost for each carrier", "what to rank"),
        ("Top 3 carriers by cost in each month", "one thing"),
        ("How many carriers did we pay?", "can be counted"),
        ("Cost of 5 lanes", "one ranking"),
        ("Cost last month in 2024", "more than one way"),
        ("How many anomalies?", "only listed"),
        ("average weight by lane", ": average"),
        ("which lanes?", "no measure"),
        ("", "no measure"),
    ],
)
def test_rejects_question_that_cannot_be_fully_parsed(question, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_question(question)


def test_answers_all_predefined_questions(spark, folder, tables):
    answers = sorted_rows(finance.answer_english_question(spark, folder))
    assert {question for question, *_ in answers} == set(finance.STANDING_QUESTIONS)
    assert (
        finance.STANDING_QUESTIONS[-1],
        "feed=rail; commodity=Coil",
        "cost_per_tonne",
        5,
    ) in answers
    assert finance.answer_english_question(spark, tables()).count() == 0
