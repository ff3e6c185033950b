"""Star schema integrity checks, to run after every build or refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.entry_points import entry_point
from flightmart.operators.joins import join_per_key
from flightmart.plans.dimensions import Dimension
from flightmart.plans.fact import ROLES, Star, build_refreshed_star_schema
from flightmart.plans.figures import union_with_labels


def check_star_integrity(star: Star) -> DataFrame:
    """Return the `offending_rows` count per table and check, or 0 if the check passes.

    Dimensions are checked for duplicate surrogate keys ('repeated_key') and for current records
    that share a code and would fan out joins ('code_open_twice'). The fact table is checked per
    role for orphaned foreign keys and, if it has the role's code column, for mismatched codes.
    """
    results = {"flights_fact": _check_fact_integrity(star)}
    for dimension, members in star.members.items():
        results[f"{dimension.source}_dim"] = _check_dimension_integrity(
            dimension, members
        )
    return union_with_labels("table_name", results)


def _check_fact_integrity(star: Star) -> DataFrame:
    fact, checks = star.fact, {}
    for role in ROLES:
        member_column = f"{role.name}_member"
        dimension = role.dimension
        grouped = star.members[dimension].groupBy(
            F.col(dimension.key).alias(role.key_column)
        )
        members = grouped.agg(
            F.struct(F.min(dimension.code).alias("code")).alias(member_column)
        )
        fact = join_per_key(fact, members.dropna(), [role.key_column], "left")
        checks[f"orphaned_{role.name}"] = F.col(member_column).isNull()
        if role.code_column in star.fact.columns:
            code_matches = F.col(member_column)["code"].eqNullSafe(
                F.col(role.code_column)
            )
            checks[f"wrong_{role.name}_code"] = (
                F.col(member_column).isNotNull() & ~code_matches
            )
    counts = fact.agg(
        *[F.count_if(condition).alias(name) for name, condition in checks.items()]
    )
    return counts.unpivot([], list(checks), "check_name", "offending_rows")


def _check_dimension_integrity(dimension: Dimension, members: DataFrame) -> DataFrame:
    def count_duplicates(df: DataFrame, column: str) -> DataFrame:
        duplicates = df.groupBy(column).count().where("count > 1")
        return duplicates.selectExpr("coalesce(sum(count), 0) AS offending_rows")

    current = members.where(f"current_record = 'Y' AND {dimension.code} IS NOT NULL")
    checks = {
        "repeated_key": count_duplicates(members, dimension.key),
        "code_open_twice": count_duplicates(current, dimension.code),
    }
    return union_with_labels("check_name", checks)


@entry_point
def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and refresh the star schema, then return the violation count per integrity check."""
    return check_star_integrity(
        build_refreshed_star_schema(spark, data_dir, with_airport_updates=True)
    )
