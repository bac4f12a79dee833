"""Sales star schema: customer, product and date dimensions, the sales fact, and its constraint checks.

Only files with no malformed amount or date feed the schema. Dimension keys are dense 1..N in code-point order,
assigned by range-sorting across partitions (see :mod:`quarry.operators.keys`), and are reassigned on every run.
The date key is computed from the date rather than looked up. Constraints are checked before anything is written;
the load then replaces the dimensions and, last, the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import decimal_or_null, timestamp_or_null
from quarry.functions.text import strip_outer
from quarry.operators.keys import assign_dense_keys
from quarry.operators.quality import DataQualityError, require_columns, union_all
from quarry.plans.sales import RAW_COLUMNS, dedup_rows, file_failures, rows_of_sound_files
from quarry.session import default_output_root, ensure_checkpoint_dir
from quarry.sinks.tables import read_back, replace_table
from quarry.sources.tables import read_table

REQUIRED_COLUMNS = ("order_id", "customer_name", "product", "category", "amount", "order_date")

# Largest absolute amount a NUMERIC(12, 2) column holds is below this bound.
AMOUNT_LIMIT = 10**10


def source_rows(raw: DataFrame) -> DataFrame:
    """Rows of strictly valid files, deduplicated, with stripped names and typed amount and date."""
    rows = dedup_rows(rows_of_sound_files(raw.select(*RAW_COLUMNS), check_amounts=True))
    return rows.select(
        "source_file",
        "order_id",
        strip_outer("customer_name").alias("customer_name"),
        strip_outer("product").alias("product"),
        strip_outer("category").alias("category"),
        decimal_or_null("amount").alias("amount"),
        timestamp_or_null("order_date").alias("order_date"),
    )


def customer_dimension(source: DataFrame) -> DataFrame:
    names = source.where(F.col("customer_name").isNotNull()).select("customer_name").distinct()
    return assign_dense_keys(names, ["customer_name"], "customer_key")


def product_dimension(source: DataFrame) -> DataFrame:
    pairs = (
        source.where(F.col("product").isNotNull() & F.col("category").isNotNull())
        .select("product", "category")
        .distinct()
    )
    return assign_dense_keys(pairs, ["category", "product"], "product_key").select(
        "product_key", "product", "category"
    )


def date_key(ts: F.Column) -> F.Column:
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def date_dimension(source: DataFrame) -> DataFrame:
    dates = source.where(F.col("order_date").isNotNull()).select(F.to_date("order_date").alias("full_date")).distinct()
    return dates.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").cast("int").alias("year"),
        F.month("full_date").cast("int").alias("month"),
        F.dayofmonth("full_date").cast("int").alias("day"),
    )


def sales_fact(source: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each cleaned sale with its customer, product and date keys (null when the inputs are null)."""
    joined = source.join(dim_customer, "customer_name", "left").join(dim_product, ["product", "category"], "left")
    return joined.select(
        "order_id",
        F.col("customer_key").cast("int").alias("customer_key"),
        F.col("product_key").cast("int").alias("product_key"),
        date_key(F.col("order_date")).alias("date_key"),
        "amount",
    )


def _repeated_rows(df: DataFrame, columns: list[str], table: str, rule: str) -> DataFrame:
    """Rows whose (non-null) value occurs more than once, all copies counted."""
    present = df
    for c in columns:
        present = present.where(F.col(c).isNotNull())
    groups = present.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("copies"))), F.lit(0)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("n").cast("bigint").alias("violating_rows")
    )


def _null_rows(df: DataFrame, table: str, rules: list[tuple[str, F.Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    stacked = [
        F.struct(F.lit(rule).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violating_rows"))
        for i, (rule, _) in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*stacked))).select(
        F.lit(table).alias("table_name"), "rule", "violating_rows"
    )


def constraint_violations(
    dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame, fact: DataFrame
) -> DataFrame:
    """All thirteen declared rules, one row each, with the number of violating rows (0 when the rule holds)."""
    return union_all(
        [
            _null_rows(dim_customer, "dim_customer", [("customer_name_not_null", F.col("customer_name").isNull())]),
            _repeated_rows(dim_customer, ["customer_name"], "dim_customer", "customer_name_unique"),
            _null_rows(
                dim_product,
                "dim_product",
                [("product_not_null", F.col("product").isNull()), ("category_not_null", F.col("category").isNull())],
            ),
            _repeated_rows(dim_product, ["product", "category"], "dim_product", "product_category_unique"),
            _repeated_rows(dim_date, ["full_date"], "dim_date", "full_date_unique"),
            _null_rows(fact, "fact_sales", [("order_id_not_null", F.col("order_id").isNull())]),
            _repeated_rows(fact, ["order_id"], "fact_sales", "order_id_unique"),
            _null_rows(
                fact,
                "fact_sales",
                [
                    ("customer_key_not_null", F.col("customer_key").isNull()),
                    ("product_key_not_null", F.col("product_key").isNull()),
                    ("date_key_not_null", F.col("date_key").isNull()),
                    ("amount_not_null", F.col("amount").isNull()),
                    ("amount_fits_12_2", F.abs(F.col("amount")) >= F.lit(AMOUNT_LIMIT)),
                ],
            ),
        ]
    )


def build_star(raw: DataFrame) -> dict[str, DataFrame]:
    """The four star-schema tables. The cleaned source is checkpointed once and feeds all of them, instead of
    being recomputed (scan, file refusal, deduplication) for each dimension and again for the fact."""
    ensure_checkpoint_dir(raw.sparkSession)
    source = source_rows(raw).checkpoint(eager=True)
    dim_customer = customer_dimension(source)
    dim_product = product_dimension(source)
    return {
        "dim_customer": dim_customer,
        "dim_product": dim_product,
        "dim_date": date_dimension(source),
        "fact_sales": sales_fact(source, dim_customer, dim_product),
    }


def tag_broken_rules(fact: DataFrame) -> DataFrame:
    """Fact rows with ``broken_rules``, the rules of ``fact_sales`` that each breaks. All rows of a repeated order id do."""
    repeated = fact.groupBy("order_id").agg(F.count("*").alias("_copies")).where("_copies > 1 and order_id is not null")
    rules = [(f"{c}_not_null", F.col(c).isNull()) for c in fact.columns]
    rules += [("amount_fits_12_2", F.abs("amount") >= F.lit(AMOUNT_LIMIT)), ("order_id_unique", F.col("_copies").isNotNull())]
    broken = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in rules]))
    return fact.join(repeated, "order_id", "left").select(*fact.columns, broken.alias("broken_rules"))


def reload_warehouse(
    spark: SparkSession, raw: DataFrame, output_root: str | None = None, dry_run: bool = False, strict: bool = False
) -> DataFrame:
    """Build the star schema, check every constraint, then replace the dimensions and the fact, in that order.

    Files with a malformed amount or date are left out and written to ``refused_files``. Fact rows that break a rule are
    stored as ``refused_sales`` with all rules they break. When a rule is broken by what remains, or with ``strict`` by
    any row, the job raises and writes nothing. Returns the fact rows.
    """
    require_columns(raw, REQUIRED_COLUMNS)
    star = build_star(raw)
    if not strict:
        tagged = tag_broken_rules(star["fact_sales"]).checkpoint(eager=True)
        star["fact_sales"] = tagged.where(F.size("broken_rules") == 0).drop("broken_rules")
        # A null name or product only ever belongs to refused sales.
        star["dim_customer"] = star["dim_customer"].where("customer_name is not null")
        star["dim_product"] = star["dim_product"].where("product is not null and category is not null")
    violations = constraint_violations(star["dim_customer"], star["dim_product"], star["dim_date"],
                                       star["fact_sales"])
    broken = [r for r in violations.collect() if r["violating_rows"] > 0]
    if broken:
        details = "; ".join(f"{r['table_name']}.{r['rule']}: {r['violating_rows']}" for r in broken)
        raise DataQualityError(f"Star schema constraints violated, nothing written: {details}")
    if dry_run:
        return star["fact_sales"]
    root = f"{(output_root or default_output_root(spark)).rstrip('/')}/warehouse"
    replace_table(file_failures(raw), f"{root}/refused_files")
    if not strict:
        replace_table(tagged.where(F.size("broken_rules") > 0), f"{root}/refused_sales")
    for name in ("dim_customer", "dim_product", "dim_date", "fact_sales"):
        replace_table(star[name], f"{root}/{name}")
    return read_back(spark, f"{root}/fact_sales")


# ---------------------------------------------------------------------------------------------------------------
# Queries over the stored sales_extract table


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_extract")


def warehouse_source_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows of strictly valid files, deduplicated, stripped and typed for the star schema."""
    return source_rows(_raw(spark, source_dir))


def warehouse_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: distinct names with dense keys in name order."""
    return customer_dimension(source_rows(_raw(spark, source_dir)))


def warehouse_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: distinct (product, category) pairs keyed by category, then product."""
    return product_dimension(source_rows(_raw(spark, source_dir)))


def warehouse_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: observed calendar dates with their parts."""
    return date_dimension(source_rows(_raw(spark, source_dir)))


def warehouse_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: each cleaned sale with its customer, product and date keys."""
    return build_star(_raw(spark, source_dir))["fact_sales"]


def warehouse_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirteen star-schema rules with their violating row counts."""
    star = build_star(_raw(spark, source_dir))
    return constraint_violations(star["dim_customer"], star["dim_product"], star["dim_date"], star["fact_sales"])


def sales_warehouse_load(spark: SparkSession, source_dir: str, output_root: str | None = None,
                         dry_run: bool = False, strict: bool = False) -> DataFrame:
    """Build the star schema, check every rule, then replace dimensions and fact."""
    return reload_warehouse(spark, _raw(spark, source_dir), output_root, dry_run, strict)
