"""Identity linking, link suggestions and clustering, tested on synthetic users and employees."""

from hourbridge.plans.identity.clusters import identity_clusters
from hourbridge.plans.identity.linking import link_identities, suggest_identity_links
from tests.builders import employee, user, write_tables
from tests.support import index_by_key


def test_email_matching_ignores_only_case_and_trailing_spaces(spark, tmp_path):
    employees = [
        employee(1, "ЁЖ@example.org "),
        employee(2, "ёж@example.org"),
        employee(3, "ёж@example.org", dismissed=True),
        employee(4, "ёж@example.org", dismissed=None),
        employee(5, "eva@example.org"),
        employee(6, " "),
    ]
    expected_links = {
        "Ёж@Example.org  ": 2,
        " eva@example.org": 0,
        "eva@example.org\t": 0,
        "éva@example.org": 0,
        "": 0,
        None: 0,
    }
    users = [user(key, email) for key, email in enumerate(expected_links)] + [
        user(9, "eva@example.org", employee_id=777)
    ]

    linked = link_identities(
        spark, write_tables(tmp_path, employees=employees, tracker_users=users)
    )

    assert index_by_key(linked, "id", "employee_id") == dict(
        enumerate(expected_links.values())
    ) | {9: 777}


def test_suggests_closest_active_employee_and_counts_all_candidates(spark, tmp_path):
    employees = [
        employee(key, f"{name}@example.org")
        for key, name in enumerate(["maria", "maria", "marta"], start=1)
    ]
    employees.append(employee(4, "mariaa@example.org", dismissed=True))
    local_parts = ["mariaa", "amria", "marxa", "maria", "nobody"]
    users = [user(key, f"{name}@example.org") for key, name in enumerate(local_parts)]

    suggested = suggest_identity_links(
        spark, write_tables(tmp_path, employees=employees, tracker_users=users)
    )

    assert index_by_key(suggested, "id", "employee_id", "distance", "candidates") == {
        0: (2, 1, 3),
        1: (2, 2, 2),
        2: (3, 1, 3),
    }


def test_shared_login_clusters_accounts_only_through_an_employee(spark, tmp_path):
    users = [
        user(1, login="ann"),
        user(2, login="ann"),
        user(3, login="bob"),
        user(4, login="BOB", employee_id=2),
    ]
    employees = [
        employee(1, user_name="bob"),
        employee(2, "b@example.org"),
        employee(3, "B@example.org"),
    ]

    clusters = identity_clusters(
        spark, write_tables(tmp_path, employees=employees, tracker_users=users)
    )

    actual = index_by_key(
        clusters.filter("kind = 'user'"),
        "member_id",
        "first_user_id",
        "first_employee_id",
        "members",
    )
    assert actual == {1: (1, None, 1), 2: (2, None, 1), 3: (3, 1, 5), 4: (3, 1, 5)}
