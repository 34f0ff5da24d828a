"""Named constants of the rental preset.

Operators take every column name and threshold as a parameter; these values
are the defaults that the rent-estimation jobs use.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Region kept by default: the metro region of the offers table.
DEFAULT_REGION = "Kernstadt"
REGION_COL = "state"

TARGET = "base_rent"
ID_COL = "scout_id"
TIME_COL = "scraped_at"
IDENTITY = [ID_COL, TIME_COL]

# Raw column names that the mapping renames to the system's names.
RENAMES = {"no_rooms": "rooms", "balcony": "has_balcony", "garden": "has_garden"}

# Columns every input table must carry; offers also need the target.
REQUIRED_COLUMNS = [
    "living_space", "rooms", "floor", "year_constructed", "postal_code", "district",
    "heating_type", "condition", "has_kitchen", "has_balcony", "has_garden", "cellar",
]

# Allowed value ranges (inclusive) of the main numeric columns.
VALUE_RANGES = [
    ("base_rent", 100.0, 10000.0),
    ("living_space", 10.0, 500.0),
    ("rooms", 0.5, 20.0),
    ("floor", 0.0, 50.0),
    ("year_constructed", 1800.0, 2030.0),
]

# Numeric and categorical columns handled by imputation.
IMPUTE_NUMERIC = ["living_space", "rooms", "floor", "year_constructed", "base_rent",
                  "service_charge", "total_rent"]
IMPUTE_CATEGORICAL = ["postal_code", "district", "condition", "interior_qual",
                      "heating_type", "firing_types"]

# Feature engineering: the year ages are measured from, age bins and size bins (right-closed).
AGE_BASE_YEAR = 2026
AGE_CLIP = (0.0, 200.0)
AGE_EDGES = [0, 5, 20, 50, 100, 200]
AGE_LABELS = ["very_new", "new", "medium", "old", "very_old"]
SIZE_EDGES = [0, 40, 70, 100, 500]
SIZE_LABELS = ["small", "medium", "large", "very_large"]
ROOMS_PER_M2_CAP = 0.1
AMENITY_COLS = ["has_kitchen", "has_balcony", "has_garden", "cellar"]

# Learned feature vector: numeric features first, then one-hot categories.
NUMERIC_FEATURES = ["living_space", "rooms", "floor", "building_age", "log_size",
                    "rooms_per_m2", "amenity_score"]
CATEGORICAL_FEATURES = ["postal_code", "district", "heating_type", "condition",
                        "age_bin", "size_bin"]

# Feature columns that models may use, by kind.
FEATURE_LISTS = {
    "numeric": NUMERIC_FEATURES,
    "categorical": CATEGORICAL_FEATURES,
    "boolean": AMENITY_COLS,
}

# Columns of the modelling table, in order.
MODELLING_COLUMNS = [
    "scout_id", "scraped_at", "living_space", "rooms", "floor", "year_constructed",
    "building_age", "log_size", "rooms_per_m2", "amenity_score", "postal_code",
    "district", "heating_type", "condition", "age_bin", "size_bin", "base_rent",
]

# Cleaning recipe bounds and outlier factor.
CLEAN_TARGET_RANGE = (100.0, 10000.0)
CLEAN_AREA_RANGE = (10.0, 500.0)
CLEAN_ROOMS_RANGE = (0.5, 20.0)
OUTLIER_FACTOR = 3.0

# Evaluation bands of the error report (right-closed edges and labels).
PRICE_EDGES = [0, 500, 1000, 1500, 10000]
PRICE_LABELS = ["<500", "500-1000", "1000-1500", ">1500"]
AREA_EDGES = [0, 40, 70, 100, 500]
AREA_LABELS = ["<40", "40-70", "70-100", ">100"]
ACCURACY_THRESHOLDS = [50, 100, 200]

# Served model: imported tree ensembles and the time split of evaluation.
SERVED_MODEL_ID = 502
RAW_SCALE_MODEL_ID = 501
SERVED_MODEL_NAME = "gbm_log_rent"
EVALUATION_START = datetime(2019, 10, 1, tzinfo=timezone.utc)
TREE_FEATURES = ["living_space", "rooms", "floor", "year_constructed"]

# Conformal interval and drift settings.
CONFORMAL_ALPHA = 0.1
PSI_BINS = 10
PSI_FLOOR = 1e-4
PSI_STABLE = 0.1
PSI_MODERATE = 0.25
DRIFT_FEATURES = ["living_space", "rooms", "floor"]

# Request contract of the quote service (inclusive bounds).
REQUEST_RULES = [
    ("living_space", 10.0, 500.0, True),
    ("rooms", 0.5, 20.0, True),
    ("floor", 0.0, 50.0, False),
    ("year_constructed", 1800.0, 2030.0, False),
]

# Random search space of boosted trees.
SEARCH_SPACE = {
    "n_trees": (200, 899),
    "learning_rate": (0.01, 0.15),
    "num_leaves": (8, 63),
    "min_rows_per_leaf": (10, 59),
    "row_sample": (0.6, 1.0),
    "column_sample": (0.5, 1.0),
}
SEARCH_CANDIDATES = 40
CV_FOLDS = 5
SEED = 42
SECOND_SEED = 7
