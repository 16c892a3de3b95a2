"""Answer questions by running LLM-generated SQL against the warehouse.

Spark has to plan each statement, so statements are deduplicated and submitted in small batches. Executors write the
results directly to storage, and the stored results are then joined to the questions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, to_json, when

from stewardlake.assistant.replies import Chat
from stewardlake.functions.text import first_select_statement
from stewardlake.operators.salting import hot_keys, salted_join
from stewardlake.schemas import TEXT, struct
from stewardlake.session import (
    MAX_CONCURRENT_JOBS,
    materialize,
    run_concurrently,
    scratch_folder,
)
from stewardlake.sources.store import Store, append
from stewardlake.warehouse.loading import Warehouse
from stewardlake.warehouse.schema import STAR

STATEMENTS_PER_JOB = 16

NO_STATEMENT_ERROR = "The reply holds no SELECT statement that ends in a semicolon"
UNSAFE_STATEMENT_ERROR = "The statement could call code outside Spark SQL"

# Analyzed plan nodes that run Java methods or shell commands, regardless of the name used in the SQL text.
_UNSAFE_PLAN_NODES = {"CallMethodViaReflection", "TryReflect", "ScriptTransformation"}

# SQLSTATE classes for statement errors: unsupported feature, cardinality, data, syntax, limits, `raise_error`.
_STATEMENT_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "54", "P0")
# SQLSTATEs within those classes that indicate missing or inaccessible files instead.
_STORAGE_SQLSTATES = ("42K03", "42501")

_RECORDS = "records"
_FAILURES = "failures"


def build_sql_instructions() -> str:
    """Build the system prompt for SQL generation, including the warehouse schema."""
    tables = (
        f"{name}({', '.join(field.simpleString() for field in schema)})"
        for name, schema in STAR.items()
    )
    return (
        "Reply with one Spark SQL SELECT statement, ending in a semicolon, over these tables:\n"
        + "\n".join(tables)
    )


def generate_sql(questions: DataFrame, chat: Chat, store: Store) -> DataFrame:
    """Prompt the model for SQL for each distinct non-empty question and return (question_id, reply, error)."""
    distinct_questions = (
        questions.filter("question != ''")
        .selectExpr("question_id", "question AS prompt")
        .distinct()
    )
    prompts = materialize(
        distinct_questions.withColumn("passages", array().cast("array<string>"))
    )
    return chat.ask(prompts, build_sql_instructions(), store).select(
        "question_id", "reply", "error"
    )


def execute_generated_sql(replies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run the SQL in each (question_id, reply, error) row and return (question_id, statement, record, error).

    Each question gets one row per JSON-encoded `record`, or a single row with a null `record` if the result is empty
    or there is an `error`. Only the first SELECT in a reply is run, in a session that cannot query files by path.
    Cluster and storage failures are raised rather than recorded as statement errors.
    """
    spark = warehouse.spark
    parsed = materialize(
        replies.withColumn("statement", first_select_statement(col("reply"))).drop(
            "reply"
        )
    )
    results = Store(spark, scratch_folder(spark, "statements"))
    results.create(
        {
            _RECORDS: struct(statement=TEXT, record=TEXT),
            _FAILURES: struct(statement=TEXT, failure=TEXT),
        }
    )
    runner = _StatementRunner(_create_restricted_session(warehouse), results)

    statements = (
        row.statement
        for row in parsed.select("statement").dropna().distinct().toLocalIterator()
    )
    for batches in _batched(
        _batched(statements, STATEMENTS_PER_JOB), MAX_CONCURRENT_JOBS
    ):
        runner.run(batches)

    outcomes = results.read(_RECORDS).unionByName(
        results.read(_FAILURES), allowMissingColumns=True
    )
    error = coalesce(
        "error", "failure", when(col("statement").isNull(), NO_STATEMENT_ERROR)
    )
    skewed_keys = hot_keys(outcomes, "statement")
    joined = salted_join(
        parsed,
        outcomes,
        "statement",
        "left",
        repeated=skewed_keys,
        row_id="question_id",
    )
    return joined.select("question_id", "statement", "record", error.alias("error"))


def _create_restricted_session(warehouse: Warehouse) -> SparkSession:
    session = warehouse.spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    session.conf.set("spark.sql.variable.substitute", "false")
    session.conf.set(
        "spark.sql.shuffle.partitions",
        warehouse.spark.conf.get("spark.sql.shuffle.partitions"),
    )
    for name, df in Warehouse(session, warehouse.store.folder.path).read_all().items():
        df.createOrReplaceTempView(name)
    return session


class _StatementRunner:
    """Runs SQL statements in `session` and appends their records or errors to `results`."""

    def __init__(self, session: SparkSession, results: Store) -> None:
        self.session = session
        self.results = results

    def run(self, batches: list[list[str]]) -> None:
        """Run the statement batches concurrently, one Spark job per batch."""
        failures: dict[str, str] = {}
        staged = run_concurrently(
            self.session,
            lambda batch: self._write(self._plan(batch, failures), failures),
            batches,
        )
        changes = [append(_RECORDS, path) for paths in staged for path in paths]
        if failures:
            table = pa.table(
                {"statement": list(failures), "failure": list(failures.values())}
            )
            changes.append(append(_FAILURES, self.session.createDataFrame(table)))
        self.results.commit(*changes)

    def _plan(
        self, statements: list[str], failures: dict[str, str]
    ) -> dict[str, DataFrame]:
        plans = {}
        record = to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")
        for statement in statements:
            try:
                df = self.session.sql(statement)
                if _get_plan_node_names(df) & _UNSAFE_PLAN_NODES:
                    failures[statement] = UNSAFE_STATEMENT_ERROR
                else:
                    plans[statement] = df.select(
                        lit(statement).alias("statement"), record
                    )
            except (PySparkException, Py4JJavaError) as error:
                if not isinstance(error, AnalysisException) and not _is_statement_error(
                    error
                ):
                    raise
                failures[statement] = _first_line(error)
        return plans

    def _write(
        self, plans: dict[str, DataFrame], failures: dict[str, str]
    ) -> list[str]:
        """Stage all results in one job; on a statement error, retry each plan separately to isolate the failures."""
        try:
            return (
                [self.results.stage(_RECORDS, reduce(DataFrame.union, plans.values()))]
                if plans
                else []
            )
        except (PySparkException, Py4JJavaError) as error:
            if not _is_statement_error(error):
                raise
            if len(plans) > 1:
                return [
                    path
                    for item in plans.items()
                    for path in self._write(dict([item]), failures)
                ]
            failures.update(dict.fromkeys(plans, _first_line(error)))
            return []


def _get_plan_node_names(df: DataFrame) -> set[str]:
    """Return the class names of all operators and expressions in the analyzed plan, including subqueries."""
    names = set()
    plan = df._jdf.queryExecution().analyzed().toJSON()
    json.loads(
        plan,
        object_hook=lambda node: names.add(str(node.get("class")).rpartition(".")[2]),
    )
    return names


def _is_statement_error(error: PySparkException | Py4JJavaError) -> bool:
    if isinstance(error, PySparkException):
        sqlstate = error.getSqlState() or ""
    else:
        sqlstate = error.java_exception.toString().partition("SQLSTATE: ")[2]
    return sqlstate.startswith(_STATEMENT_SQLSTATE_CLASSES) and not sqlstate.startswith(
        _STORAGE_SQLSTATES
    )


def _batched(items: Iterable, size: int) -> Iterator[list]:
    iterator = iter(items)
    while batch := list(islice(iterator, size)):
        yield batch


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().splitlines()[0]
