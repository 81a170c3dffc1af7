"""Read-only policy for analyst SQL, decided on the plan that Spark parses from it.

The policy: one statement that is a query, whose every table is one of the three
marts (optionally qualified ``analytics.``) or a name that a WITH in scope defines,
with no file path or table function, calling none of ``reflect``, ``try_reflect`` or
``java_method``. Parsing runs nothing, and what is run later is the text that was
parsed, so the policy sees what Spark sees.

Only kinds of plan nodes known to be harmless pass; anything else is rejected. The
policy guards against mistakes and does not replace catalog permissions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import SparkSession

ALLOWED_TABLES = {"mart_product_performance", "mart_category_performance", "mart_review_quality"}
ALLOWED_SCHEMA = "analytics"

#: Functions that reach outside SQL.
FORBIDDEN_FUNCTIONS = {"reflect", "try_reflect", "java_method"}

#: Plan nodes of which queries consist, relations aside.
QUERY_NODES = {
    "Aggregate", "Distinct", "Except", "Filter", "Generate", "GlobalLimit", "Intersect", "Join", "LateralJoin",
    "LocalLimit", "LocalRelation", "Offset", "OneRowRelation", "OneRowRelation$", "PipeOperator", "Pivot", "Project",
    "Repartition", "RepartitionByExpression", "Sample", "Sort", "SubqueryAlias", "Union", "UnresolvedHaving",
    "UnresolvedHint", "UnresolvedInlineTable", "UnresolvedRelation", "UnresolvedSubqueryColumnAliases",
    "UnresolvedWith", "Unpivot", "WithWindowDefinition",
}
#: Nodes that read something other than a table by its plain name.
OTHER_SOURCES = {
    "PlanWithUnresolvedIdentifier", "RelationTimeTravel", "UnresolvedTableValuedFunction", "UnresolvedTVFAliases",
}
SUBQUERIES = {"Exists", "LateralSubquery", "ListQuery", "ScalarSubquery"}

#: Reasons for a rejection; the first that applies is reported.
REASONS = ("no_sql", "multiple_statements", "not_read_only", "table_not_allowed", "forbidden_function")


@contextmanager
def quoted_names(spark: SparkSession) -> Iterator[None]:
    """Read ``"name"`` as a name, as standard SQL does, while analyst SQL is parsed."""
    setting = "spark.sql.ansi.doubleQuotedIdentifiers"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def statements(spark: SparkSession, sql: str) -> list[str]:
    """The statements of a text, as Spark's SQL shell would split them."""
    split = spark._jvm.org.apache.spark.sql.catalyst.util.StringUtils.splitSemiColonWithIndex(sql, False)
    return [s for s in _items(split) if s.strip()]


def _items(seq: JavaObject) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _kind(node: JavaObject) -> str:
    return node.getClass().getSimpleName()


def _table_allowed(parts: list[str], defined: frozenset[str]) -> bool:
    *schema, name = [p.lower() for p in parts]
    return (not schema and name in defined) or (schema in ([], [ALLOWED_SCHEMA]) and name in ALLOWED_TABLES)


def _plan_faults(plan: JavaObject, defined: frozenset[str]) -> Iterator[str]:
    """Reasons against a plan; ``defined`` holds the names that WITH clauses around it define."""
    kind = _kind(plan)
    if kind in OTHER_SOURCES:
        yield "table_not_allowed"
    elif kind not in QUERY_NODES:
        yield "not_read_only"
    elif kind == "UnresolvedRelation" and not _table_allowed(_items(plan.multipartIdentifier()), defined):
        yield "table_not_allowed"
    if kind == "UnresolvedWith":
        for relation in _items(plan.cteRelations()):
            name = relation._1().lower()
            # A definition sees the ones before it, and itself only if it may recurse.
            yield from _plan_faults(relation._2(), defined | {name} if plan.allowRecursion() else defined)
            defined = defined | {name}
    expressions = _items(plan.expressions())
    if kind == "WithWindowDefinition":
        expressions += _items(plan.windowDefinitions().values().toSeq())
    for expression in expressions:
        yield from _expression_faults(expression, defined)
    for child in _items(plan.children()):
        yield from _plan_faults(child, defined)


def _expression_faults(expression: JavaObject, defined: frozenset[str]) -> Iterator[str]:
    kind = _kind(expression)
    if kind in SUBQUERIES:
        yield from _plan_faults(expression.plan(), defined)
    elif kind == "UnresolvedFunction":
        if _items(expression.nameParts())[-1].lower() in FORBIDDEN_FUNCTIONS:
            yield "forbidden_function"
    elif kind == "UnresolvedGenerator":
        if expression.name().funcName().lower() in FORBIDDEN_FUNCTIONS:
            yield "forbidden_function"
    elif kind == "ExpressionWithUnresolvedIdentifier":  # its name is known only when it runs
        yield "forbidden_function"
    for child in _items(expression.children()):
        yield from _expression_faults(child, defined)


def assess(spark: SparkSession, sql: str | None) -> tuple[bool, str | None]:
    """(allowed, reason); ``reason`` is one of :data:`REASONS`, or null when allowed."""
    found = statements(spark, sql) if sql else []
    if len(found) != 1:
        return False, "multiple_statements" if found else "no_sql"
    with quoted_names(spark):
        try:
            plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(found[0])
        except ParseException:
            return False, "not_read_only"
    faults = set(_plan_faults(plan, frozenset()))
    reason = next((r for r in REASONS if r in faults), None)
    return reason is None, reason
