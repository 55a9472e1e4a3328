"""Declarative description of a nested document.

A :class:`Document` has a root table keyed by one column and a list of :class:`Branch` es. Each
branch becomes one array-of-struct column: its base rows belong to the root through
``owner_key``, optional :class:`Attach` ments are left-joined to it (lookups, one-to-many
attributes), and ``fields`` pick the struct members in output order. ``requires`` names a table
that must hold a row for the owner before any base row is shown (a child reached through a
parent row).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Attach:
    """Left-join ``table`` (alias ``alias``) on ``table.key == <ref>``, where ref is ``alias.column``."""

    alias: str
    table: str
    key: str
    ref: str
    columns: tuple[str, ...]
    # whether ``ref`` is the owner key itself, so the table can be scoped to the requested owners
    owned: bool = False


@dataclass(frozen=True)
class Branch:
    """One array column of the document."""

    name: str
    table: str
    owner_key: str
    columns: tuple[str, ...]
    fields: tuple[tuple[str, str], ...]  # (output name, "alias.column"); the base alias is "base"
    attach: tuple[Attach, ...] = ()
    requires: tuple[str, str] | None = None  # (table, its owner-key column)


@dataclass(frozen=True)
class Document:
    """A document per root key, made of branches in output order."""

    root: str
    root_key: str
    key_name: str
    branches: tuple[Branch, ...]


def _lookup(alias: str, kind: str, fk: str) -> Attach:
    return Attach(alias, kind, "id", f"base.{fk}", ("id", "name", "status", "operationType"))


# The account profile: root facts, tags, and the three child collections with their lookups.
# Field names and order are the message format; the capital O in "_OperationType" is intended.
PROFILE = Document(
    root="account",
    root_key="id",
    key_name="account_id",
    branches=(
        Branch(
            name="account_info",
            table="account",
            owner_key="id",
            columns=("id", "status", "operationType"),
            attach=(
                Attach("t", "account_type", "accountId", "base.id", ("accountId", "type"), owned=True),
                Attach("i", "individual", "accountId", "base.id",
                       ("accountId", "firstName", "lastName", "primaryProfessionId"), owned=True),
                Attach("p", "professions", "id", "i.primaryProfessionId", ("id", "name")),
            ),
            fields=(
                ("id", "base.id"),
                ("status", "base.status"),
                ("firstName", "i.firstName"),
                ("lastName", "i.lastName"),
                ("accountType", "t.type"),
                ("primaryProfessionName", "p.name"),
                ("account_operationType", "base.operationType"),
            ),
        ),
        Branch(
            name="tags",
            table="user_tag",
            owner_key="account_id",
            columns=("account_id", "tag_id"),
            attach=(Attach("g", "tags", "id", "base.tag_id", ("id", "name", "deleted_at", "operationType")),),
            fields=(
                ("id", "g.id"),
                ("tagName", "g.name"),
                ("deleted_at", "g.deleted_at"),
                ("tag_operationType", "g.operationType"),
            ),
        ),
        Branch(
            name="individual_course_or_training",
            table="individual_course_or_training",
            owner_key="accountId",
            columns=("id", "accountId", "courseId", "operationType"),
            requires=("individual", "accountId"),
            attach=(_lookup("c", "courses", "courseId"),),
            fields=(
                ("id", "base.id"),
                ("accountId", "base.accountId"),
                ("courseId", "base.courseId"),
                ("courseName", "c.name"),
                ("courseStatus", "c.status"),
                ("course_OperationType", "c.operationType"),
                ("individualCourseOrTraining_operationType", "base.operationType"),
            ),
        ),
        Branch(
            name="individual_education",
            table="individual_education",
            owner_key="accountId",
            columns=("id", "accountId", "degreeId", "universityId", "operationType"),
            requires=("individual", "accountId"),
            attach=(_lookup("d", "degrees", "degreeId"), _lookup("u", "universities", "universityId")),
            fields=(
                ("id", "base.id"),
                ("accountId", "base.accountId"),
                ("degreeId", "base.degreeId"),
                ("degreeName", "d.name"),
                ("degreeStatus", "d.status"),
                ("degree_OperationType", "d.operationType"),
                ("universityId", "base.universityId"),
                ("universityName", "u.name"),
                ("universityStatus", "u.status"),
                ("university_OperationType", "u.operationType"),
                ("individualEducation_operationType", "base.operationType"),
            ),
        ),
        Branch(
            name="individual_experience",
            table="individual_experience",
            owner_key="accountId",
            columns=("id", "accountId", "companyId", "employmentTypeId", "positionId", "operationType"),
            requires=("individual", "accountId"),
            attach=(
                _lookup("c", "companies", "companyId"),
                _lookup("e", "employee_types", "employmentTypeId"),
                _lookup("p", "positions", "positionId"),
            ),
            fields=(
                ("id", "base.id"),
                ("accountId", "base.accountId"),
                ("companyId", "base.companyId"),
                ("companyName", "c.name"),
                ("companyStatus", "c.status"),
                ("company_operationType", "c.operationType"),
                ("employmentTypeId", "base.employmentTypeId"),
                ("employeeTypeName", "e.name"),
                ("employeeTypeStatus", "e.status"),
                ("employeeType_operationType", "e.operationType"),
                ("positionId", "base.positionId"),
                ("positionName", "p.name"),
                ("positionStatus", "p.status"),
                ("position_operationType", "p.operationType"),
                ("individualExperience_operationType", "base.operationType"),
            ),
        ),
    ),
)

# Element fields that are no text.
TIMESTAMP_FIELDS = ("deleted_at",)

# Tables of the profile that hold a bounded number of rows (lookups), as opposed to the ones that
# grow with the number of accounts.
DIMENSION_TABLES = ("professions", "tags", "lookups")
