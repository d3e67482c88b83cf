"""Column names, roles and fixed schemas of the attrition data."""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of a landed extract row, in file order (snake_case, as landed).
RAW_BUSINESS = [
    "customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure",
    "phone_service", "multiple_lines", "internet_service", "online_security",
    "online_backup", "device_protection", "tech_support", "streaming_tv",
    "streaming_movies", "contract", "paperless_billing", "payment_method",
    "monthly_charges", "total_charges", "churn",
]
RAW_AUDIT = ["load_dttm", "source_file", "row_id"]
RAW_COLUMNS = RAW_BUSINESS + RAW_AUDIT

# Extract header names of the same 21 columns, in the same order.
CLEAN_BUSINESS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]
RAW_TO_CLEAN = dict(zip(RAW_BUSINESS, CLEAN_BUSINESS))

# Yes/No columns mapped to 1/0 by the cleaning step.
YES_NO_COLUMNS = ["Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn"]
# Columns parsed as coerced numbers by the cleaning step.
NUMERIC_COLUMNS = ["tenure", "MonthlyCharges", "TotalCharges"]
TARGET = "Churn"
ID = "customerID"

# Model features: numeric ones, then categorical ones, in this order.
NUMERICAL_FEATURES = ["tenure", "MonthlyCharges", "TotalCharges"]
CATEGORICAL_FEATURES = [
    "InternetService", "Contract", "PaymentMethod", "MultipleLines",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies",
]

CLEAN_TYPES = {
    "SeniorCitizen": T.IntegerType(),
    "Partner": T.IntegerType(), "Dependents": T.IntegerType(),
    "PhoneService": T.IntegerType(), "PaperlessBilling": T.IntegerType(),
    "Churn": T.IntegerType(),
    "tenure": T.DoubleType(), "MonthlyCharges": T.DoubleType(),
    "TotalCharges": T.DoubleType(),
}

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_BUSINESS]
    + [
        T.StructField("load_dttm", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_id", T.LongType()),
    ]
)
EXTRACT_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_BUSINESS])

# Declared widths (characters) of the landing table's text columns.
RAW_WIDTHS = {
    "customer_id": 20, "gender": 20, "senior_citizen": 5, "partner": 5,
    "dependents": 5, "tenure": 10, "phone_service": 5, "multiple_lines": 50,
    "internet_service": 50, "online_security": 50, "online_backup": 50,
    "device_protection": 50, "tech_support": 50, "streaming_tv": 50,
    "streaming_movies": 50, "contract": 50, "paperless_billing": 5,
    "payment_method": 100, "monthly_charges": 20, "total_charges": 20,
    "churn": 5, "source_file": 255,
}

# The 19 fields of a scoring record: texts, 0/1 integers and numbers.
SCORE_TEXT_FIELDS = [
    "gender", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaymentMethod",
]
SCORE_INT_FIELDS = ["SeniorCitizen", "Partner", "Dependents", "PhoneService", "PaperlessBilling"]
SCORE_NUMBER_FIELDS = ["tenure", "MonthlyCharges", "TotalCharges"]
SCORE_FIELDS = SCORE_TEXT_FIELDS + SCORE_INT_FIELDS + SCORE_NUMBER_FIELDS

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("body", T.StringType()),
])

STAGING_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("senior_citizen", T.IntegerType()),
    T.StructField("partner", T.IntegerType()),
    T.StructField("dependents", T.IntegerType()),
    T.StructField("tenure_months", T.IntegerType()),
    T.StructField("record_dttm", T.TimestampType()),
])
CONTRACT_TYPE_SCHEMA = T.StructType([
    T.StructField("contract_key", T.IntegerType()),
    T.StructField("contract_name", T.StringType()),
])
PAYMENT_METHOD_SCHEMA = T.StructType([
    T.StructField("payment_key", T.IntegerType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("is_electronic", T.IntegerType()),
])
SERVICE_PROFILE_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("phone_service", T.IntegerType()),
    T.StructField("multiple_lines", T.IntegerType()),
    T.StructField("internet_service", T.StringType()),
    T.StructField("online_security", T.IntegerType()),
    T.StructField("online_backup", T.IntegerType()),
    T.StructField("device_protection", T.IntegerType()),
    T.StructField("tech_support", T.IntegerType()),
    T.StructField("streaming_tv", T.IntegerType()),
    T.StructField("streaming_movies", T.IntegerType()),
])
CUSTOMER_CONTRACT_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("contract_key", T.IntegerType()),
    T.StructField("payment_key", T.IntegerType()),
    T.StructField("paperless_billing", T.IntegerType()),
    T.StructField("monthly_charges", T.DecimalType(10, 2)),
    T.StructField("total_charges", T.DecimalType(10, 2)),
    T.StructField("churn", T.IntegerType()),
    T.StructField("contract_dttm", T.TimestampType()),
])
