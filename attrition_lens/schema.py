"""Column names and schemas of the employee tables."""

from pyspark.sql import types as T

EMPLOYEE_ID = "Employee_ID"
AGE = "Age"
GENDER = "Gender"
DEPARTMENT = "Department"
JOB_TITLE = "Job_Title"
EXPERIENCE = "Experience_Years"
EDUCATION = "Education_Level"
LOCATION = "Location"
SALARY = "Salary"
ATTRITION = "Attrition"

# The ten employee columns, in export header order.
STAFF_COLUMNS = [
    EMPLOYEE_ID, AGE, GENDER, DEPARTMENT, JOB_TITLE,
    EXPERIENCE, EDUCATION, LOCATION, SALARY, ATTRITION,
]

STAFF_SCHEMA = T.StructType([
    T.StructField(EMPLOYEE_ID, T.LongType()),
    T.StructField(AGE, T.IntegerType()),
    T.StructField(GENDER, T.StringType()),
    T.StructField(DEPARTMENT, T.StringType()),
    T.StructField(JOB_TITLE, T.StringType()),
    T.StructField(EXPERIENCE, T.IntegerType()),
    T.StructField(EDUCATION, T.StringType()),
    T.StructField(LOCATION, T.StringType()),
    T.StructField(SALARY, T.DoubleType()),
    T.StructField(ATTRITION, T.StringType()),
])

# The columns that filters and charts use.
CHART_COLUMNS = [AGE, GENDER, DEPARTMENT, EXPERIENCE, SALARY, ATTRITION]

# Numeric measures used by the distribution statistics, in display order.
MEASURES = [AGE, EXPERIENCE, SALARY]

# Categorical columns encoded for the classifier; Attrition becomes the label.
CATEGORICAL_COLUMNS = [GENDER, DEPARTMENT, JOB_TITLE, LOCATION, EDUCATION, ATTRITION]
FEATURE_CATEGORIES = [GENDER, DEPARTMENT, JOB_TITLE, LOCATION, EDUCATION]

# The attrition value that marks a leaver, and the two classes of the crosstab.
LEAVER = "Yes"
CLASSES = ["No", "Yes"]

COHORT_FILTER_SCHEMA = T.StructType([
    T.StructField("filter_id", T.LongType()),
    T.StructField("filter_name", T.StringType()),
    T.StructField("departments", T.ArrayType(T.StringType())),
    T.StructField("genders", T.ArrayType(T.StringType())),
    T.StructField("age_min", T.IntegerType()),
    T.StructField("age_max", T.IntegerType()),
    T.StructField("salary_min", T.LongType()),
    T.StructField("salary_max", T.LongType()),
    T.StructField("experience_min", T.IntegerType()),
    T.StructField("experience_max", T.IntegerType()),
    T.StructField("saved_at", T.TimestampType()),
])

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
