"""Star-schema rules on small hand-made tables."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import checks, gold, silver

D = dt.datetime
AS_OF = D(2025, 1, 1)


def _silver(spark, customers, demographics, locations, products, categories, sales):
    raw = {
        "crm_cust_info": spark.createDataFrame(customers, (
            "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
            "cst_marital_status string, cst_gndr string, cst_create_date date")),
        "erp_cust_az12": spark.createDataFrame(demographics, "cid string, bdate date, gen string"),
        "erp_loc_a101": spark.createDataFrame(locations, "cid string, cntry string"),
        "crm_prd_info": spark.createDataFrame(products, (
            "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
            "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")),
        "erp_px_cat_g1v2": spark.createDataFrame(categories,
                                                 "id string, cat string, subcat string, maintenance string"),
        "crm_sales_details": spark.createDataFrame(sales, (
            "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, "
            "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")),
    }
    return {name: silver.CLEANERS[name](df, AS_OF) for name, df in raw.items()}


def _fixture(spark):
    d = dt.date(2020, 1, 1)
    customers = [(1, "K1", "Ann", "A", "M", "M", d), (2, "K2", "Bo", "B", "S", "", d),
                 (3, "K3", "Cy", "C", "S", "F", d), (4, "K4", "Di", "D", "M", None, d)]
    demographics = [("NASK1", dt.date(1980, 1, 1), "Female"), ("K1", dt.date(1981, 1, 1), "F"),
                    ("nask2", dt.date(1990, 1, 1), "male"), ("K4", dt.date(2999, 1, 1), None)]
    locations = [("K-1", "DE"), ("K-2", "  "), ("K-3", " france ")]
    products = [(10, "AA-BB-B", "b", 5, "R ", D(2020, 1, 1), None),
                (11, "AA-BB-Z", "z", None, "m", D(2019, 1, 1), None),
                (12, "AA-BB-A", "a", 7, "s", D(2020, 1, 1), None),
                (13, "AA-BB-Z", "z-old", 3, "m", D(2018, 1, 1), D(2010, 1, 1)),
                (14, "CC-DD-X", "x", 1, "T", D(2020, 1, 1), None),
                (15, "EE-FF-X", "x2", 1, "T", D(2020, 2, 1), None)]
    categories = [("AA_BB", "Bikes", "Road", "Yes")]
    sales = [("S1", "Z", 1, 20200105, 20200110, 20200115, 10, 1, 10),
             ("S2", "X ", 3, 20200105, 20200110, 20200115, 10, 1, 10),
             ("S3", "NOPE", 99, 20200105, 20200110, 20200115, 10, 1, 10),
             ("S4", None, None, 0, 0, 0, None, None, None)]
    return _silver(spark, customers, demographics, locations, products, categories, sales)


def test_dimensions_and_fact(spark):
    s = _fixture(spark)
    star = gold.build_star(s)
    rows = sorted(star.dim_products.collect(), key=lambda r: r.product_key)
    products = {r.product_number: r for r in rows}
    # Current versions ordered by start date, then short key in binary order.
    assert [r.product_number for r in rows] == ["Z", "A", "B", "X", "X"]
    assert products["Z"].product_cost == 0 and products["Z"].category == "Bikes"
    assert products["A"].product_line == "Other Sales"
    x_rows = [r for r in star.dim_products.collect() if r.product_number == "X"]
    assert all(r.category is None for r in x_rows)

    customers = star.dim_customers.collect()
    by_id = {}
    for r in customers:
        by_id.setdefault(r.customer_id, []).append(r)
    assert len(by_id[1]) == 2  # two ERP rows conform to K1
    assert {r.gender for r in by_id[1]} == {"Male"}  # CRM gender wins
    assert by_id[2][0].gender == "Male" and by_id[2][0].country == "n/a"  # blank country
    assert by_id[3][0].gender == "Female" and by_id[3][0].country == "france"
    assert by_id[4][0].country is None and by_id[4][0].birth_date is None  # no location row
    assert by_id[4][0].gender == "n/a"
    assert sorted(r.customer_key for r in customers) == list(range(1, len(customers) + 1))

    fact = star.fact_sales.collect()
    s1 = [r for r in fact if r.order_number == "S1"]
    assert len(s1) == 2 and len({r.customer_key for r in s1}) == 2
    s2 = [r for r in fact if r.order_number == "S2"]
    assert len(s2) == 2  # one short key under two raw keys
    s3 = [r for r in fact if r.order_number == "S3"][0]
    assert s3.product_key is None and s3.customer_key is None
    orphans_c = checks.orphan_facts(star.fact_sales, star.dim_customers, "customer_key")
    orphans_p = checks.orphan_facts(star.fact_sales, star.dim_products, "product_key")
    assert {r.order_number for r in orphans_c.collect()} == {"S3", "S4"}
    assert {r.order_number for r in orphans_p.collect()} == {"S3", "S4"}


def test_key_check_reports_multiplying_keys(spark):
    star = gold.build_star(_fixture(spark))
    found = {(r.dimension, r.natural_key): r.row_count
             for r in checks.dimension_key_check(star.dim_customers, star.dim_products).collect()}
    assert found == {("dim_customers", "1"): 2, ("dim_products", "X"): 2}


def test_product_validity_ends(spark):
    products = [(1, "AA-BB-K", "k", 1, "R", D(2019, 3, 1), D(2000, 1, 1)),
                (2, "aa-bb-k ", "k", 1, "R", D(2020, 3, 1), None),
                (3, "AA-BB-K", "k", 1, "R", D(2021, 3, 1), None),
                (4, "AA-BB-T", "t", 1, "R", D(2021, 3, 1), None),
                (5, "AA-BB-T", "t", 1, "R", D(2021, 3, 1), None)]
    df = spark.createDataFrame(products, (
        "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"))
    ends = {r.prd_id: r.prd_end_dt for r in silver.clean_products(df).collect()}
    assert ends[1] == dt.date(2020, 2, 29) and ends[2] == dt.date(2021, 2, 28) and ends[3] is None
    # Tied starts: one of the two ends the day before it starts.
    assert sorted([ends[4], ends[5]], key=lambda v: (v is not None, v)) == [None, dt.date(2021, 2, 28)]
    assert silver.clean_products(df).where(F.col("prd_id") == 2).first().prd_key == "k "
