"""Input table schemas and readers."""

from pyspark.sql import DataFrame, SparkSession

# Per-profile word count columns, in schema order.
INTEREST_TERMS = (
    "basketball hockey rowing climbing skating cycling running karate sports guitar piano choir "
    "concert drums music painting poetry theater comics gaming coding robots chess fashion makeup "
    "sneakers thrift jewelry camping fishing horses baking clubbing detention smoking drugs"
).split()
GLYPH_FEATURES = [f"f{number:02d}" for number in range(1, 17)]
BIOPSY_FEATURES = [
    f"{measurement}_{statistic}"
    for statistic in ("mean", "se", "worst")
    for measurement in (
        "radius texture perimeter area smoothness compactness concavity points symmetry dimension"
    ).split()
]

SCHEMAS = {
    "biopsies": "biopsy_id bigint, diagnosis string, "
    + ", ".join(f"{name} double" for name in BIOPSY_FEATURES),
    "csv_lines": "line_id bigint, folder string, file_name string, line_no int, raw_line string",
    "filter_scores": (
        "case_id bigint, model string, scored_at timestamp_ntz, actual_type string, "
        "predict_type string, prob_spam double"
    ),
    "glyphs": "glyph_id bigint, letter string, "
    + ", ".join(f"{name} int" for name in GLYPH_FEATURES),
    "grocery_baskets": "basket_id bigint, store_id bigint, sold_at timestamp_ntz, item_list string",
    "image_networks": "network_id bigint, class_names array<string>, model binary",
    "lexicon": "word string, is_stop boolean, embedding array<float>",
    "loans": (
        "loan_id bigint, checking_balance string, months_loan_duration int, credit_history string, "
        "purpose string, amount int, savings_balance string, employment_duration string, "
        "percent_of_income int, years_at_residence int, age int, other_credit string, "
        "housing string, existing_loans_count int, job string, dependents int, phone string, "
        "defaulted string"
    ),
    "passengers": (
        "passenger_id bigint, survived int, pclass int, full_name string, sex string, age double, "
        "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
    ),
    "photographs": "photo_id bigint, file_name string, content binary",
    "policies": (
        "member_id bigint, age int, geo_area string, vehicle_type string, est_value int, "
        "miles_driven int, college_grad_ind int, speeding_ticket_ind int, hard_braking_ind int, "
        "late_driving_ind int, clean_driving_ind int, expenses double, loyalty_years int, "
        "vehicles_covered int, premium_plan_ind int, mobile_app_user int, home_auto_bundle int, "
        "auto_pay_ind int, recent_rate_increase int, churn int"
    ),
    "sms_messages": "message_id bigint, received_at timestamp_ntz, sms_type string, body string",
    "teen_profiles": "profile_id bigint, gradyear int, gender string, age double, friends int, "
    + ", ".join(f"{name} int" for name in INTEREST_TERMS),
    "used_cars": (
        "listing_id bigint, model_year int, model string, price int, mileage int, color string, "
        "transmission string, first_registered string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to `<name>.parquet`, which may be a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
