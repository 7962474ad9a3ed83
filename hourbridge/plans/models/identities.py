"""Entity resolution between tracker accounts and employees.

Variants of an employee's email address and user name are derived from an account's email, login
and real name. These variants, alone and in pairs, are the blocking keys for candidate employees. A
logistic regression trained on the existing links learns the weight of each match feature.

The only features are which variants match and whether the employee is active. Employees with the
same blocking key and active flag are therefore deduplicated to the latest one; any of them that
matches the account on more fields is found under the more specific key. A shared address thus adds
a few candidates to an account, rather than one per employee using it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    substring,
    substring_index,
    translate,
    when,
)

from hourbridge.functions.text import normalize_person_name
from hourbridge.operators.joins import skew_join
from hourbridge.operators.keyed import latest_per_key
from hourbridge.plans.models import FITTED_DIGITS, is_held_out
from hourbridge.sources.storage import stage, stage_with_metrics
from hourbridge.sources.tables import Tables

# The Russian alphabet and its common Latin transliteration.
CYRILLIC = "а б в г д е ё ж з и й к л м н о п р с т у ф х ц ч ш щ ъ ы ь э ю я".split()
ROMANISED = "a b v g d e e zh z i y k l m n o p r s t u f kh ts ch sh shch ' y ' e yu ya".split()

# Account identifier variants to compare with an employee's email address and user name.
ADDRESS_SPELLINGS = ("address", "mailbox", "dotted_name", "login")
NAME_SPELLINGS = ("login", "login_stem", "short_name", "mailbox")
MATCH_FEATURES = (
    "address = staff_address",
    *(f"{variant} = staff_mailbox" for variant in ADDRESS_SPELLINGS[1:]),
    *(f"{variant} = staff_name" for variant in NAME_SPELLINGS),
)


def learn_identity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a scored employee match for each account, using a model trained on the existing links.

    Accounts in the test ``split`` are linked but held out from training, so they can be used to
    estimate the accuracy of proposals for unlinked accounts. Existing links are not modified.
    """
    tables = Tables(spark, data_dir)
    accounts = get_accounts_with_spellings(tables)
    pairs, metrics = stage_with_metrics(
        build_labelled_pairs(accounts, tables.employees),
        both_kinds=expr("min(label) < max(label)"),
    )
    score = _fit_match_probability(pairs, metrics["both_kinds"]).alias("score")
    best_matches = latest_per_key(
        pairs.filter("found").select("id", "employee_id", score),
        ["id"],
        ["score", "employee_id"],
    )
    return accounts.join(best_matches, "id", "left").selectExpr(
        "id", "split", "employee_id AS proposed_employee_id", "score"
    )


def build_labelled_pairs(accounts: DataFrame, employees: DataFrame) -> DataFrame:
    """Build account-employee pairs with match features (``agrees``) and, for training accounts, a ``label``.

    ``found`` marks pairs matched on a blocking key. A training account's existing link is always included.
    """
    normalized_employees = employees.select(
        "employee_id",
        expr("dismissed IS FALSE AS active"),
        normalize_person_name("email").alias("staff_address"),
        _extract_mailbox("email").alias("staff_mailbox"),
        normalize_person_name("user_name").alias("staff_name"),
    )
    join_keys = ["address_key", "name_key"]
    keyed_employees = _build_blocking_keys(
        normalized_employees, ["staff_address", "staff_mailbox"], ["staff_name"]
    )
    latest_employees = latest_per_key(
        keyed_employees, [*join_keys, "active"], ["employee_id"]
    )
    candidate_pairs = skew_join(
        _build_blocking_keys(accounts, ADDRESS_SPELLINGS, NAME_SPELLINGS),
        latest_employees,
        join_keys,
        spread_by="id",
    )
    train_accounts = accounts.filter("split = 'train'").withColumn(
        "employee_id", col("link")
    )
    linked_pairs = skew_join(
        train_accounts, normalized_employees, "employee_id", spread_by="id"
    )

    features = ", ".join(
        f"double(({condition}) IS TRUE)" for condition in (*MATCH_FEATURES, "active")
    )
    label = "IF(split = 'train', int(link = employee_id), NULL) AS label"
    return (
        candidate_pairs.unionByName(linked_pairs, allowMissingColumns=True)
        .groupBy("id", "employee_id", expr(f"array({features}) AS agrees"), expr(label))
        .agg(expr("count(address_key) > 0 AS found"))
    )


def get_accounts_with_spellings(tables: Tables) -> DataFrame:
    """Return each account with its ``split``, existing employee ``link`` and identifier variants."""
    employee_lookup = tables.employees.selectExpr(
        "employee_id", "employee_id != 0 AS linked"
    )
    users = skew_join(
        tables.tracker_users, employee_lookup, "employee_id", "left", spread_by="id"
    )
    split = (
        when(expr("linked IS NOT TRUE"), "unlinked")
        .when(is_held_out("id"), "test")
        .otherwise("train")
    )
    return stage(
        users.select(
            "id",
            split.alias("split"),
            col("employee_id").alias("link"),
            *_spelling_columns(),
        )
    )


def _build_blocking_keys(
    df: DataFrame, address_cols: Sequence[str], name_cols: Sequence[str]
) -> DataFrame:
    """Explode to one row per pair of address and name variants; either key may be empty, but not both."""
    for key, variant_cols in (("address_key", address_cols), ("name_key", name_cols)):
        df = df.withColumn(
            key, explode(array_distinct(array_compact(array(lit(""), *variant_cols))))
        )
    return df.filter("address_key != '' OR name_key != ''")


def _fit_match_probability(candidates: DataFrame, has_both_classes: bool) -> Column:
    """Fit the model and return it as a column expression. Use equal weights if either class is missing."""
    weights, intercept = [1.0] * (len(MATCH_FEATURES) + 1), -2.0
    if has_both_classes:
        examples = candidates.filter("label IS NOT NULL").withColumn(
            "features", array_to_vector("agrees")
        )
        model = LogisticRegression(regParam=0.01, maxIter=25).fit(examples)
        *weights, intercept = (
            round(float(value), FITTED_DIGITS)
            for value in (*model.coefficients, model.intercept)
        )
    weighted_sum = " + ".join(
        f"{weight}D * agrees[{index}]" for index, weight in enumerate(weights)
    )
    return expr(f"1 / (1 + exp(-({intercept}D + {weighted_sum})))")


def _spelling_columns() -> list[Column]:
    first_name = _transliterate_name("firstname")
    last_name = _transliterate_name("lastname")
    return [
        normalize_person_name("mail").alias("address"),
        _extract_mailbox("mail").alias("mailbox"),
        normalize_person_name("login").alias("login"),
        normalize_person_name(regexp_replace("login", r"[_\d].*", "")).alias(
            "login_stem"
        ),
        concat(first_name, lit("."), last_name).alias("dotted_name"),
        concat(substring(first_name, 1, 1), last_name).alias("short_name"),
    ]


def _extract_mailbox(address_col: str) -> Column:
    return normalize_person_name(substring_index(address_col, "@", 1))


def _transliterate_name(name_col: str) -> Column:
    """Transliterate a name to lowercase a-z, as used in logins. Return null if the result is empty."""
    unaccented = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xE0, 0x180))
    }
    char_map = unaccented | dict(zip(CYRILLIC, ROMANISED, strict=True))
    one_to_one = {
        letter: latin for letter, latin in char_map.items() if len(latin) == 1
    }
    text = translate(lower(name_col), "".join(one_to_one), "".join(one_to_one.values()))
    one_to_many = sorted(char_map.keys() - one_to_one.keys())
    text = reduce(
        lambda acc, letter: replace(acc, lit(letter), lit(char_map[letter])),
        one_to_many,
        text,
    )
    return nullif(regexp_replace(text, "[^a-z]", ""), lit(""))
