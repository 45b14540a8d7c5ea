from pyspark.sql import Row

from frameweave.plans import duplicates

PERSONS_SCHEMA = (
    "id string, name string, given_name string, family_name string, sort_name string, gender string, "
    "birth_date string, death_date string, image string, links array<struct<note:string,url:string>>, "
    "images array<struct<url:string>>, identifiers array<struct<scheme:string,identifier:string>>, "
    "other_names array<struct<lang:string,name:string,note:string>>, "
    "contact_details array<struct<type:string,value:string>>"
)


def test_duplicate_candidates_on_spelling_variants(spark, tmp_dir):
    # Made-up person records: the same people entered twice with case, accents,
    # spacing and name order changed, plus unrelated people sharing one attribute only.
    def person(id_, name, family, birth, ids=None, contacts=None):
        return Row(
            id=id_, name=name, given_name=None, family_name=family, sort_name=None, gender=None, birth_date=birth,
            death_date=None, image=None, links=None, images=None,
            identifiers=[Row(scheme=s, identifier=i) for s, i in (ids or [])] or None,
            other_names=None, contact_details=[Row(type=t, value=v) for t, v in (contacts or [])] or None,
        )

    rows = [
        person("p01", "Jörte Kari", "Kari", "1930-01-02"),
        person("p02", "  KARI   JORTE ", "KARI", "1930-01-02"),
        person("p03", "Jorte Kari", "Kari", "1955-05-05"),
        person("p04", "Ann Lee", "Lee", "1970", ids=[("roll_no", "R1")]),
        person("p05", "Anne Lee", "LEE", None, ids=[("roll_no", "R1")]),
        person("p06", "Bo Chan", "Chan", "1980", ids=[("roll_no", "R2")]),
        person("p07", "Cy Dunn", "Dunn", "1980", ids=[("roll_no", "R2")]),
        person("p08", "Di Eng", "Eng", "1991-03-03", contacts=[("email", "DI@x.example")]),
        person("p09", "Diana Eng", "Eng", "1991", contacts=[("email", "di@x.example ")]),
        person("p10", "Ed Fox", "Fox", "1960", contacts=[("phone", "555")]),
        person("p11", "Flo Gil", "Gil", "1961", contacts=[("phone", "555")]),
        person("p01", "Jörte Kari", "Kari", "1930-01-02"),
    ]
    df = spark.createDataFrame(rows, PERSONS_SCHEMA)
    folder = f"{tmp_dir}/data"
    df.write.parquet(f"{folder}/persons.parquet")
    got = {r.id: (r.duplicate_of, r.group_size, r.evidence) for r in duplicates.person_duplicate_candidates(spark, folder).collect()}
    assert got == {
        "p02": ("p01", 2, "name_birth"),
        "p05": ("p04", 2, "identifier"),
        "p09": ("p08", 2, "email"),
    }
