"""Sale detail rows and the dashboard's sale search, paging and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.textmatch import matches_all

SALE_COLUMNS = [
    "order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age", "user_level",
    "sku_price", "sku_num", "sku_name", "sku_tm_id", "province_id", "dt",
]
PAGE_COLUMNS = [c for c in SALE_COLUMNS if c not in ("province_id", "sku_num")]
PAGE_SIZES = (10, 20, 50, 100)

# Age bands of the dashboard pie chart, in display order.
AGE_BANDS = ["20岁以下", "20-30岁", "30岁以上"]
# Gender slices of the dashboard pie chart: code and label.
GENDERS = [("M", "男"), ("F", "女")]


def whole_years(birthday, on_date):
    """Completed years from ``birthday`` to ``on_date``."""
    before_birthday = (F.month(on_date) < F.month(birthday)) | (
        (F.month(on_date) == F.month(birthday)) & (F.dayofmonth(on_date) < F.dayofmonth(birthday))
    )
    return (F.year(on_date) - F.year(birthday) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def sold_lines(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order is stored, joined on the order id text, with the order's buyer, province and date."""
    lines = order_lines.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", F.col("order_price").alias("sku_price"), "sku_num",
        F.col("order_id").cast("string").alias("order_key"),
    )
    ords = orders.select(
        F.col("id").alias("order_key"),
        F.when(F.col("user_id").rlike(r"^-?[0-9]+$"), F.col("user_id").try_cast("bigint")).alias("user_id"),
        "province_id",
        F.col("create_date").alias("dt"),
    )
    return lines.join(ords, "order_key")


def sale_detail(order_lines: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """One wide sale row per order line whose order is stored.

    The lines of :func:`sold_lines` get the buyer and the catalogue item (left
    joins). No side is broadcast by hint: the planner and AQE choose from measured
    sizes, so a growing user table falls back to a shuffle join by itself.
    """
    buyers = users.select(
        F.col("id").alias("user_id"),
        F.col("gender").alias("_gender"),
        "user_level",
        "birthday",
    )
    items = skus.select(F.col("id").alias("sku_id"), "sku_name", F.col("tm_id").alias("sku_tm_id"))
    joined = sold_lines(order_lines, orders).join(buyers, "user_id", "left").join(items, "sku_id", "left")
    gender = F.upper(F.trim(F.col("_gender")))
    return joined.select(
        "order_detail_id", "order_id", "user_id", "sku_id",
        F.when(gender.isin("F", "M"), gender).alias("user_gender"),
        whole_years(F.col("birthday"), F.to_date("dt")).alias("user_age"),
        "user_level", "sku_price", "sku_num", "sku_name", "sku_tm_id", "province_id", "dt",
    )


def sale_search(detail: DataFrame, d: str, keyword: str | None = "") -> DataFrame:
    """Sale rows of ``d`` whose item name contains every keyword token, ignoring case."""
    return detail.where((F.col("dt") == F.lit(d)) & matches_all(F.col("sku_name"), keyword)).select(*SALE_COLUMNS)


def sale_page(matched: DataFrame, offset: int = 0, size: int = 10) -> DataFrame:
    """Rows ``offset + 1`` .. ``offset + size`` of the matched rows by order_detail_id.

    The sort is a top-k (``offset + size`` rows per task), not a full sort,
    and the page number is added on the page alone.
    """
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    if offset < 0:
        raise ValueError("offset must be 0 or more")
    page = matched.orderBy("order_detail_id").offset(offset).limit(size)
    # The window below only ever sees the page itself (at most ``size`` rows).
    rn = F.row_number().over(Window.orderBy("order_detail_id"))
    return page.select((rn + F.lit(offset)).cast("bigint").alias("row_no"), *PAGE_COLUMNS)


def age_share(matched: DataFrame) -> DataFrame:
    """(name, value, share) per age band; shares are of all matched rows."""
    age = F.col("user_age")
    counts = matched.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(age < 20).alias("b0"),
        F.count_if((age >= 20) & (age <= 30)).alias("b1"),
        F.count_if(age > 30).alias("b2"),
    )
    stacked = ", ".join(f"'{name}', b{i}" for i, name in enumerate(AGE_BANDS))
    rows = counts.select("total", F.expr(f"stack({len(AGE_BANDS)}, {stacked}) as (name, value)"))
    return _with_share(rows)


def gender_share(matched: DataFrame) -> DataFrame:
    """(gender, name, value, share) for male and female buyers."""
    g = F.col("user_gender")
    counts = matched.agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(g == F.lit(code)).alias(f"g_{code}") for code, _ in GENDERS]
    )
    stacked = ", ".join(f"'{code}', '{name}', g_{code}" for code, name in GENDERS)
    rows = counts.select("total", F.expr(f"stack({len(GENDERS)}, {stacked}) as (gender, name, value)"))
    return _with_share(rows)


def _with_share(rows: DataFrame) -> DataFrame:
    share = F.when(F.col("total") > 0, F.col("value") / F.col("total")).otherwise(F.lit(0.0)).cast("double")
    cols = [c for c in rows.columns if c not in ("total",)]
    return rows.select(*[F.col(c).cast("bigint").alias(c) if c == "value" else F.col(c) for c in cols], share.alias("share"))


def search_reply(matched: DataFrame, offset: int = 0, size: int = 10) -> DataFrame:
    """The dashboard's whole sale search reply as one row.

    total, the page rows, and the age and gender slices. The counts of all
    slices come from one aggregate over the matched rows and the page from a
    top-k; the two one-row parts are unioned and folded, so no join is needed
    and the matched rows are read twice, not four times.
    """
    page = sale_page(matched, offset, size)
    detail = page.agg(F.array_sort(F.collect_list(F.struct(*page.columns))).alias("detail"))
    age, g = F.col("user_age"), F.col("user_gender")
    counts = matched.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(age < 20).alias("b0"),
        F.count_if((age >= 20) & (age <= 30)).alias("b1"),
        F.count_if(age > 30).alias("b2"),
        *[F.count_if(g == F.lit(code)).alias(f"g_{code}") for code, _ in GENDERS],
    )

    def share(c):
        return F.when(F.col("total") > 0, F.col(c) / F.col("total")).otherwise(F.lit(0.0)).cast("double")

    slices = counts.select(
        "total",
        F.array(*[
            F.struct(F.lit(name).alias("name"), F.col(f"b{i}").alias("value"), share(f"b{i}").alias("share"))
            for i, name in enumerate(AGE_BANDS)
        ]).alias("age_share"),
        F.array(*[
            F.struct(F.lit(code).alias("gender"), F.lit(name).alias("name"), F.col(f"g_{code}").alias("value"),
                     share(f"g_{code}").alias("share"))
            for code, name in GENDERS
        ]).alias("gender_share"),
    )
    parts = slices.unionByName(detail, allowMissingColumns=True)
    return parts.agg(
        F.max("total").alias("total"),
        F.first("detail", ignorenulls=True).alias("detail"),
        F.first("age_share", ignorenulls=True).alias("age_share"),
        F.first("gender_share", ignorenulls=True).alias("gender_share"),
    )


def province_sales(sold: DataFrame, provinces: DataFrame) -> DataFrame:
    """Units sold per province over all rows of :func:`sold_lines`; 0 for provinces without sales.

    Sale rows are reduced to one row per province id first, so the join sees
    at most one row per province on each side.
    """
    units = sold.where(F.col("province_id").isNotNull()).groupBy("province_id").agg(F.sum("sku_num").alias("units"))
    provs = provinces.select("id", "name", F.col("id").cast("string").alias("province_id"))
    joined = provs.join(units, "province_id", "left")
    return joined.select("id", "name", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"))


def province_order_amount(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Order count and value per (create_date, province_id), with the province name."""
    per = orders.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("order_amount"),
    )
    names = provinces.select(F.col("id").cast("string").alias("province_id"), "name")
    return per.join(names, "province_id", "left").select("create_date", "province_id", "name", "orders", "order_amount")
