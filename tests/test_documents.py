"""Profile documents on small hand-written tables: the message format and its edge cases."""

import datetime as dt
import json
from nestflow.plans.profile import build_profiles, messages_of
from nestflow.sources.tables import TableSet
from tests.helpers import write_tables

GOLDEN = {
    "account": [("a1", "active", "insert")],
    "account_type": [("a1", "individual")],
    "individual": [("a1", "Sam", None, "p1")],
    "professions": [("p1", "Engineer")],
    "individual_education": [("e1", "a1", "d1", "u9", "update")],
    "lookups": [("d1", "degrees", "BSc", "active", "insert")],
    "user_tag": [("a1", "t1"), ("a1", "t1"), ("a1", "t9")],
    "tags": [("t1", "mentor", None, "insert")],
}

GOLDEN_VALUE = (
    '{"account_info":[{"id":"a1","status":"active","firstName":"Sam","accountType":"individual",'
    '"primaryProfessionName":"Engineer","account_operationType":"insert"}],'
    '"tags":[{},{"id":"t1","tagName":"mentor","tag_operationType":"insert"}],'
    '"individual_course_or_training":[{}],'
    '"individual_education":[{"id":"e1","accountId":"a1","degreeId":"d1","degreeName":"BSc",'
    '"degreeStatus":"active","degree_OperationType":"insert","universityId":"u9",'
    '"individualEducation_operationType":"update"}],'
    '"individual_experience":[{}]}'
)


def messages(spark, folder):
    return {r.key: r.value for r in messages_of(build_profiles(TableSet(spark, folder))).collect()}


def test_golden_message(spark, scratch):
    folder = write_tables(spark, scratch, GOLDEN)
    assert messages(spark, folder) == {"a1": GOLDEN_VALUE}


def test_lone_account_has_one_info_element_and_empty_branches(spark, scratch):
    folder = write_tables(spark, scratch, {"account": [("a1", None, None)]})
    doc = json.loads(messages(spark, folder)["a1"])
    assert doc == {"account_info": [{"id": "a1"}], "tags": [{}], "individual_course_or_training": [{}],
                   "individual_education": [{}], "individual_experience": [{}]}


def test_children_need_an_individual_row_but_tags_do_not(spark, scratch):
    folder = write_tables(spark, scratch, {
        "account": [("a1", "active", "insert")],
        "individual_education": [("e1", "a1", None, None, "insert")],
        "user_tag": [("a1", "t1")],
        "tags": [("t1", "mentor", None, "insert")],
    })
    doc = json.loads(messages(spark, folder)["a1"])
    assert doc["individual_education"] == [{}]
    assert doc["tags"] == [{"id": "t1", "tagName": "mentor", "tag_operationType": "insert"}]


def test_dangling_lookups_keep_the_child_and_add_an_empty_tag(spark, scratch):
    folder = write_tables(spark, scratch, {
        "account": [("a1", "active", "insert")],
        "individual": [("a1", "Ann", "Lee", None)],
        "individual_course_or_training": [("c1", "a1", "missing", "insert")],
        "user_tag": [("a1", "t1"), ("a1", "x1"), ("a1", "x2"), ("a1", None)],
        "tags": [("t1", "mentor", None, "insert")],
    })
    doc = json.loads(messages(spark, folder)["a1"])
    assert doc["individual_course_or_training"] == [
        {"id": "c1", "accountId": "a1", "courseId": "missing", "individualCourseOrTraining_operationType": "insert"}]
    assert doc["tags"] == [{}, {"id": "t1", "tagName": "mentor", "tag_operationType": "insert"}]


def test_soft_deleted_rows_are_published(spark, scratch):
    ts = dt.datetime(2024, 1, 1, 1, 2, 3, 456789, tzinfo=dt.timezone.utc)
    folder = write_tables(spark, scratch, {
        "account": [("a1", "active", "delete")],
        "user_tag": [("a1", "t1")],
        "tags": [("t1", "mentor", ts, "delete")],
    })
    value = messages(spark, folder)["a1"]
    # microseconds are cut, not rounded, and the zone is written as Z
    assert '"deleted_at":"2024-01-01T01:02:03.456Z"' in value
    assert '"account_operationType":"delete"' in value


def test_null_fields_are_left_out_and_text_is_kept(spark, scratch):
    # made-up names with quotes, accents, CJK and surrounding blanks
    folder = write_tables(spark, scratch, {
        "account": [("a1", " Active ", None)],
        "individual": [("a1", 'Zoë "Z" 山田', None, None)],
    })
    value = messages(spark, folder)["a1"]
    assert value.startswith('{"account_info":[{"id":"a1","status":" Active ","firstName":"Zoë \\"Z\\" 山田"}]')


def test_duplicates_collapse_and_output_is_stable(spark, scratch):
    rows = {
        "account": [("a1", "active", "insert")],
        "account_type": [("a1", "individual"), ("a1", "organization")],
        "individual": [("a1", "Ann", "Lee", None)],
        "individual_course_or_training": [("c2", "a1", None, "insert"), ("c1", "a1", None, "update"),
                                          ("c2", "a1", None, "insert")],
    }
    first = messages(spark, write_tables(spark, scratch + "/one", rows))["a1"]
    shuffled = {k: list(reversed(v)) for k, v in rows.items()}
    second = messages(spark, write_tables(spark, scratch + "/two", shuffled))["a1"]
    assert first == second
    doc = json.loads(first)
    assert [e["accountType"] for e in doc["account_info"]] == ["individual", "organization"]
    assert [e["id"] for e in doc["individual_course_or_training"]] == ["c1", "c2"]


def test_keys_are_compared_exactly(spark, scratch):
    # ids with a quote, the text "None" and a null must not match anything but themselves
    folder = write_tables(spark, scratch, {
        "account": [("o'brien", "active", "insert"), ("None", "active", "insert")],
        "account_type": [("o'brien", "business"), ("none", "business")],
        "user_tag": [(None, "t1")],
        "tags": [("t1", "mentor", None, "insert")],
    })
    docs = {k: json.loads(v) for k, v in messages(spark, folder).items()}
    assert set(docs) == {"o'brien", "None"}
    assert docs["o'brien"]["account_info"][0]["accountType"] == "business"
    assert "accountType" not in docs["None"]["account_info"][0]
    assert docs["None"]["tags"] == [{}]


def test_empty_branches_can_be_empty_arrays(spark, scratch):
    folder = write_tables(spark, scratch, {"account": [("a1", None, None)]})
    row = build_profiles(TableSet(spark, folder), empty_as_null_struct=False).collect()[0]
    assert row["tags"] == [] and len(row["account_info"]) == 1


def test_packed_rows_collect_to_the_nested_branch(spark, data_dir):
    from pyspark.sql import functions as F

    from nestflow.plans.profile import nest_account_info, struct_project
    folder = f"{data_dir}/odd"
    packed = (struct_project(spark, folder).groupBy("account_id")
              .agg(F.sort_array(F.collect_set("account_info")).alias("account_info")))
    nested = nest_account_info(spark, folder)
    assert packed.exceptAll(nested).count() == 0 and nested.exceptAll(packed).count() == 0
