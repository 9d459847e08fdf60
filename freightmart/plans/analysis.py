"""Ad hoc SQL and natural-language queries, from a session that only needs the location of the tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from freightmart.functions.sql import register_functions
from freightmart.operators import questions
from freightmart.operators.anomalies import DIGEST_INPUT_COLUMNS
from freightmart.operators.measures import DIMENSIONS
from freightmart.plans.freshness import get_stale_marts
from freightmart.plans.model import CostModel
from freightmart.sources.folder import TableFolder
from freightmart.sources.warehouse import UnfinishedInputError


def run_sql(folder: TableFolder, statement: str, **params) -> DataFrame:
    """Run a SQL statement with the stored tables registered as views and the library's text parsers as functions.

    Nothing is rebuilt. Raises ``UnfinishedInputError`` if the statement references a stale mart.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    if stale_marts := sorted(filter(folder.exists, tokens & get_stale_marts(folder))):
        raise UnfinishedInputError(
            f"Out of date: {', '.join(stale_marts)}; refresh or rebuild the marts first"
        )
    folder.register_views(tokens)
    register_functions(folder.spark)
    return folder.spark.sql(statement, params or None)


class Desk:
    """Answers natural-language questions over a cost model. Raw rows are parsed once for all measure questions."""

    def __init__(self, model: CostModel):
        self._model = model
        self.movements = model.for_many_passes(
            model.in_scope().selectExpr(*questions.QUESTION_COLUMNS)
        )

    def ask(self, texts: Sequence[str]) -> list[tuple[questions.Question, DataFrame]]:
        """Return each parsed question with its answer. If any question is rejected, the whole batch fails."""
        entities = questions.find_entities(self.movements, texts)
        parsed = [questions.parse_question(text, entities) for text in texts]
        findings = None
        if any(questions.ANOMALY_MEASURE in question.measures for question in parsed):
            findings = self._model.anomalies(
                *dict.fromkeys((*DIGEST_INPUT_COLUMNS, *DIMENSIONS, "financial_period"))
            )
        return [
            (question, questions.answer_question(self.movements, question, findings))
            for question in parsed
        ]
