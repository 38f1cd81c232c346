"""Table schemas of the job-market data model and the seeded industry labels.

Every column is nullable and no table has a key: the exports repeat rows and
ids freely, and the loaders keep them as they come.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
B = T.BooleanType()
DEC38 = T.DecimalType(38, 0)


def _schema(*cols):
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


# The 25 posting columns, in table order.
JOB_POSTINGS = _schema(
    ("job_id", S), ("company_name", S), ("title", S), ("description", S),
    ("max_salary", D), ("pay_period", S), ("formatted_work_type", S),
    ("location", S), ("applies", S), ("original_listed_time", S),
    ("remote_allowed", D), ("views", L), ("job_posting_url", S),
    ("application_url", S), ("application_type", S), ("expiry", S),
    ("closed_time", S), ("formatted_experience_level", S), ("skills_desc", S),
    ("listed_time", S), ("posting_domain", S), ("sponsored", B),
    ("work_type", S), ("currency", S), ("compensation_type", S),
)
BENEFITS = _schema(("job_id", S), ("inferred", B), ("type", S))
EMPLOYEE_COUNTS = _schema(
    ("company_id", S), ("employee_count", L), ("follower_count", L),
    ("time_recorded", DEC38),
)
JOB_SKILLS = _schema(("job_id", S), ("skill_abr", S))
COMPANIES = _schema(
    ("company_id", S), ("name", S), ("description", S), ("company_size", L),
    ("state", S), ("country", S), ("city", S), ("zip_code", S),
    ("address", S), ("url", S),
)
COMPANY_INDUSTRIES = _schema(("company_id", S), ("industry", S))
COMPANY_SPECIALITIES = _schema(("company_id", S), ("speciality", S))
JOB_INDUSTRIES = _schema(("job_id", S), ("industry_id", S))
INDUSTRIES = _schema(("industry_id", S), ("industry_name", S))
LANDING = T.StructType([T.StructField("data", T.VariantType(), True)])

# Raw export files, one row per physical line.
EXPORT_LINES = _schema(("file_name", S), ("line_no", L), ("line", S))

# The industry dimension: ids IND001 to IND010 and their labels, as seeded.
INDUSTRY_SEED = [
    ("IND001", "Technologie"),
    ("IND002", "Santé"),
    ("IND003", "Finance"),
    ("IND004", "Éducation"),
    ("IND005", "Commerce de détail"),
    ("IND006", "Construction"),
    ("IND007", "Transport"),
    ("IND008", "Services juridiques"),
    ("IND009", "Médias"),
    ("IND010", "Énergie"),
]

TYPED_TABLES = {
    "job_postings": JOB_POSTINGS,
    "benefits": BENEFITS,
    "employee_counts": EMPLOYEE_COUNTS,
    "job_skills": JOB_SKILLS,
    "companies": COMPANIES,
    "company_industries": COMPANY_INDUSTRIES,
    "company_specialities": COMPANY_SPECIALITIES,
    "job_industries": JOB_INDUSTRIES,
    "industries": INDUSTRIES,
}

#: The tables that export files hold; ``industries`` is seeded instead.
EXPORT_KINDS = tuple(name for name in TYPED_TABLES if name != "industries")
