"""SQL statements of the warehouse's layers, used to test the Spark plans.

Each constant is a list of common table expressions over the eleven source
tables (registered under their own names) that restates, independently of
the DataFrame code, what one layer holds. Query modules append a final
SELECT. The SQL is written for DuckDB.
"""

from __future__ import annotations

_MEASURES = ["order_quantity", "unit_price", "discount_amount", "product_standard_cost",
             "total_product_cost", "sales_amount", "tax_amt", "freight"]

# Date named by a yyyyMMdd key; null for impossible or malformed keys.
DATE_FROM_KEY_SQL = (
    "CASE WHEN {k} BETWEEN 10000101 AND 99991231 "
    "THEN CAST(try_strptime(CAST({k} AS VARCHAR), '%Y%m%d') AS DATE) END")

# Unicode white space, stripped from both ends of names.
BLANK_CLASS_SQL = r"[\pZ\t\n\v\f\r\x1C-\x1F\x{85}]"


def _raw_lines_sql(source: str, keys: str) -> str:
    filled = ",\n    ".join(f"COALESCE({m}, 0) AS {m}" for m in _MEASURES)
    return f"""SELECT {keys}, sales_order_number, sales_order_line_number,
    {filled},
    {DATE_FROM_KEY_SQL.format(k='order_date_key')} AS order_date,
    CAST(ship_date AS DATE) AS ship_date
  FROM {source}"""


def _trusted_lines_sql(name: str, source: str, keys: str, channel: str) -> str:
    return f"""{name}_filled AS (
  {_raw_lines_sql(source, keys)}
), {name}_profit AS (
  SELECT *, CAST(sales_amount - total_product_cost AS DECIMAL(19,4)) AS profit
  FROM {name}_filled
), {name} AS (
  SELECT {keys}, sales_order_number, sales_order_line_number,
    {", ".join(_MEASURES)},
    order_date, ship_date, profit,
    CASE WHEN sales_amount > 0
         THEN CAST(profit AS DOUBLE) / CAST(sales_amount AS DOUBLE) * 100 ELSE 0.0 END
      AS margin_pct,
    CASE WHEN order_quantity > 0
         THEN CAST(sales_amount AS DOUBLE) / CAST(order_quantity AS DOUBLE) ELSE 0.0 END
      AS unit_ticket,
    CAST(sales_amount - tax_amt - freight AS DECIMAL(19,4)) AS net_revenue,
    '{channel}' AS channel,
    CAST(year(order_date) AS INTEGER) AS year,
    CAST(month(order_date) AS INTEGER) AS month,
    CAST(quarter(order_date) AS INTEGER) AS quarter
  FROM {name}_profit
)"""


INTERNET_KEYS = "product_key, order_date_key, customer_key, sales_territory_key"
RESELLER_KEYS = ("product_key, order_date_key, reseller_key, employee_key, "
                 "sales_territory_key")

_LINE_TAIL = ("sales_order_number, sales_order_line_number, " + ", ".join(_MEASURES)
              + ", order_date, ship_date, profit, margin_pct, unit_ticket, net_revenue, "
              "channel, year, month, quarter")

UNIFIED_COLUMNS = ("product_key, order_date_key, party_key, sales_territory_key, "
                   + _LINE_TAIL)

# Trusted lines of both channels and their union (no surrogate key).
TRUSTED_LINES_CTE = (
    _trusted_lines_sql("internet_lines", "fact_internet_sales", INTERNET_KEYS, "Internet")
    + ",\n"
    + _trusted_lines_sql("reseller_lines", "fact_reseller_sales", RESELLER_KEYS, "Reseller")
    + f""",
unified_lines AS (
  SELECT product_key, order_date_key, customer_key AS party_key, sales_territory_key,
    {_LINE_TAIL} FROM internet_lines
  UNION ALL
  SELECT product_key, order_date_key, reseller_key AS party_key, sales_territory_key,
    {_LINE_TAIL} FROM reseller_lines
)""")

_SALE_KEY_ORDER = ", ".join(
    f"{c.strip()} ASC NULLS FIRST"
    for c in ["channel", "sales_order_number", "sales_order_line_number"]
    + [c for c in UNIFIED_COLUMNS.split(",")
       if c.strip() not in ("channel", "sales_order_number", "sales_order_line_number")])

# The unified fact with its dense surrogate key, and the star fact.
UNIFIED_CTE = TRUSTED_LINES_CTE + f""",
unified AS (
  SELECT CAST(row_number() OVER (ORDER BY {_SALE_KEY_ORDER}) AS BIGINT) AS sale_key,
    {UNIFIED_COLUMNS}
  FROM unified_lines
)"""

_STAR_SELECT = """order_date_key AS time_key, product_key, party_key,
    sales_territory_key AS territory_key, ch.channel_key,
    sales_order_number AS order_number, sales_order_line_number AS line_number,
    order_quantity AS quantity, unit_price, discount_amount AS discount,
    product_standard_cost AS standard_cost, total_product_cost AS total_cost,
    sales_amount AS revenue, tax_amt AS tax, freight, profit, margin_pct, unit_ticket,
    net_revenue, u.channel, year, month, quarter, order_date, ship_date"""

CHANNEL_VALUES_SQL = "(VALUES (1, 'Internet'), (2, 'Reseller')) AS ch(channel_key, channel)"

STAR_LINES_CTE = TRUSTED_LINES_CTE + f""",
star_lines AS (
  SELECT {_STAR_SELECT}
  FROM unified_lines u LEFT JOIN {CHANNEL_VALUES_SQL} ON u.channel = ch.channel
)"""

STAR_CTE = UNIFIED_CTE + f""",
star AS (
  SELECT sale_key, {_STAR_SELECT}
  FROM unified u LEFT JOIN {CHANNEL_VALUES_SQL} ON u.channel = ch.channel
)"""

# Raw and trusted dimensions, and the published ones.
DIMENSIONS_CTE = f"""raw_product AS (
  SELECT p.product_key, p.product_alternate_key, p.english_product_name AS product_name,
    p.color, p.size, p.product_line, p.model_name,
    p.english_description AS product_description, p.status, p.standard_cost,
    p.list_price, p.days_to_manufacture, p.weight,
    s.product_subcategory_key, s.english_product_subcategory_name AS subcategory_name,
    c.product_category_key, c.english_product_category_name AS category_name
  FROM dim_product p
  LEFT JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
  LEFT JOIN dim_product_category c ON s.product_category_key = c.product_category_key
), trusted_product AS (
  SELECT product_key, product_alternate_key, product_name,
    COALESCE(color, 'N/A') AS color, COALESCE(size, 'N/A') AS size,
    COALESCE(product_line, 'N/A') AS product_line,
    COALESCE(model_name, product_name) AS model_name, product_description,
    COALESCE(status, 'Current') AS status, standard_cost, list_price,
    days_to_manufacture, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
    product_subcategory_key, COALESCE(subcategory_name, 'Sem Subcategoria') AS subcategory_name,
    product_category_key, COALESCE(category_name, 'Sem Categoria') AS category_name,
    CASE WHEN list_price > 0
         THEN CAST(list_price - standard_cost AS DOUBLE) / CAST(list_price AS DOUBLE) * 100
         ELSE 0.0 END AS list_margin_pct
  FROM raw_product
), product_mart AS (
  SELECT product_key, product_name, model_name AS model, product_line, color, size,
    standard_cost, list_price, subcategory_name AS subcategory, category_name AS category,
    status, list_margin_pct
  FROM trusted_product
), raw_customer AS (
  SELECT c.customer_key, c.customer_alternate_key, c.first_name, c.last_name, c.gender,
    c.birth_date, c.english_education AS education, c.english_occupation AS occupation,
    c.yearly_income, c.total_children, c.number_children_at_home, c.number_cars_owned,
    c.house_owner_flag, c.commute_distance, c.date_first_purchase,
    g.city, g.state_province_name AS state, g.english_country_region_name AS country,
    g.postal_code, g.sales_territory_key
  FROM dim_customer c LEFT JOIN dim_geography g ON c.geography_key = g.geography_key
), trusted_customer AS (
  SELECT customer_key, customer_alternate_key, first_name, last_name, gender, birth_date,
    education, occupation, yearly_income, total_children, number_children_at_home,
    number_cars_owned, house_owner_flag, commute_distance, date_first_purchase,
    COALESCE(city, 'Desconhecida') AS city, COALESCE(state, 'Desconhecido') AS state,
    COALESCE(country, 'Desconhecido') AS country, postal_code, sales_territory_key,
    regexp_replace(first_name, '^{BLANK_CLASS_SQL}+|{BLANK_CLASS_SQL}+$', '', 'g') || ' ' ||
      regexp_replace(last_name, '^{BLANK_CLASS_SQL}+|{BLANK_CLASS_SQL}+$', '', 'g')
      AS full_name,
    CASE WHEN yearly_income >= 0 AND yearly_income < 30000 THEN 'Baixa'
         WHEN yearly_income >= 30000 AND yearly_income < 60000 THEN 'Média'
         WHEN yearly_income >= 60000 AND yearly_income < 100000 THEN 'Alta'
         WHEN yearly_income >= 100000 THEN 'Premium' END AS income_band
  FROM raw_customer
), customer_mart AS (
  SELECT customer_key, full_name AS customer_name, gender, birth_date, education,
    occupation, yearly_income, income_band, number_cars_owned AS cars_owned,
    house_owner_flag, city, state, country, postal_code,
    sales_territory_key AS territory_key, date_first_purchase
  FROM trusted_customer
), raw_reseller AS (
  SELECT r.reseller_key, r.reseller_alternate_key, r.reseller_name, r.business_type,
    r.number_employees, r.order_frequency, r.product_line, r.address_line1,
    g.city, g.state_province_name AS state, g.english_country_region_name AS country,
    g.postal_code
  FROM dim_reseller r LEFT JOIN dim_geography g ON r.geography_key = g.geography_key
), trusted_reseller AS (
  SELECT reseller_key, reseller_alternate_key, reseller_name,
    COALESCE(business_type, 'Outros') AS business_type, number_employees,
    order_frequency, product_line, address_line1,
    COALESCE(city, 'Desconhecida') AS city, COALESCE(state, 'Desconhecido') AS state,
    COALESCE(country, 'Desconhecido') AS country, postal_code
  FROM raw_reseller
), reseller_mart AS (
  SELECT reseller_key, reseller_name, business_type, number_employees, product_line,
    city, state, country, postal_code
  FROM trusted_reseller
), raw_territory AS (
  SELECT sales_territory_key, sales_territory_alternate_key,
    sales_territory_region AS region, sales_territory_country AS country,
    sales_territory_group AS territory_group
  FROM dim_sales_territory
), territory_mart AS (
  SELECT sales_territory_key AS territory_key, region, country, territory_group
  FROM raw_territory
), raw_calendar AS (
  SELECT date_key, full_date_alternate_key AS full_date, day_number_of_week,
    english_day_name_of_week AS day_name, day_number_of_month, day_number_of_year,
    week_number_of_year AS week_number, english_month_name AS month_name,
    month_number_of_year AS month_number, calendar_quarter AS quarter,
    calendar_year AS year, calendar_semester AS semester, fiscal_quarter, fiscal_year,
    fiscal_semester
  FROM dim_date WHERE calendar_year BETWEEN 2010 AND 2014
), trusted_calendar AS (
  SELECT *,
    CAST(year AS VARCHAR) || '-' || lpad(CAST(month_number AS VARCHAR), 2, '0') AS year_month,
    CAST(year AS VARCHAR) || ' Q' || CAST(quarter AS VARCHAR) AS year_quarter,
    CASE WHEN quarter = 4 THEN 1 ELSE 0 END AS is_q4
  FROM raw_calendar
), time_mart AS (
  SELECT date_key AS time_key, full_date AS date, day_number_of_month AS day_of_month,
    day_name, week_number AS week, month_name, month_number AS month, quarter, semester,
    year, year_month, year_quarter, is_q4
  FROM trusted_calendar
), raw_promotion AS (
  SELECT promotion_key, promotion_alternate_key, english_promotion_name AS promotion_name,
    english_promotion_type AS promotion_type,
    english_promotion_category AS promotion_category, discount_pct, start_date, end_date,
    min_qty, max_qty
  FROM dim_promotion
), trusted_promotion AS (
  SELECT promotion_key, promotion_alternate_key, promotion_name, promotion_type,
    promotion_category, discount_pct, CAST(start_date AS DATE) AS start_date,
    CAST(end_date AS DATE) AS end_date, CAST(COALESCE(min_qty, 0) AS INTEGER) AS min_qty,
    CAST(COALESCE(max_qty, 0) AS INTEGER) AS max_qty
  FROM raw_promotion
)"""

# The ABC curve over the star lines and the product dimension.
ABC_CTE = STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE + """,
product_revenue AS (
  SELECT product_key, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
  FROM star_lines WHERE product_key IS NOT NULL GROUP BY product_key
), product_running AS (
  SELECT product_key, revenue,
    CAST(row_number() OVER (ORDER BY revenue DESC, product_key ASC) AS INTEGER) AS rank,
    SUM(revenue) OVER (ORDER BY revenue DESC, product_key ASC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_revenue,
    SUM(revenue) OVER () AS total_revenue
  FROM product_revenue
), abc AS (
  SELECT r.product_key, r.revenue,
    CASE WHEN total_revenue <> 0
         THEN CAST(r.revenue AS DOUBLE) / CAST(total_revenue AS DOUBLE) * 100 END AS share_pct,
    CASE WHEN total_revenue <> 0
         THEN CAST(cum_revenue AS DOUBLE) / CAST(total_revenue AS DOUBLE) * 100 END
      AS cum_share_pct,
    CASE WHEN total_revenue <> 0
           AND sign(total_revenue) * cum_revenue * 100 <= abs(total_revenue) * 80 THEN 'A'
         WHEN total_revenue <> 0
           AND sign(total_revenue) * cum_revenue * 100 <= abs(total_revenue) * 95 THEN 'B'
         ELSE 'C' END AS abc_class,
    r.rank, p.product_name, p.category, p.subcategory
  FROM product_running r LEFT JOIN product_mart p ON r.product_key = p.product_key
)"""


def with_ctes(ctes: str, body: str) -> str:
    """A complete statement: ``WITH <ctes> <body>``."""
    return f"WITH {ctes}\n{body}"


def round_half_even_sql(expr: str) -> str:
    """Round to two decimals, half to even, as the Spark code does."""
    return f"round_even(({expr}) * 100, 0) / 100"
