"""What the exact reports compute, stated in DuckDB SQL. The tests hold the queries to it."""

from stewardlake.warehouse.sql import CURRENT_TREATMENTS


def frequency_sql(table: str, value: str, name: str) -> str:
    """A frequency table of one expression over a table."""
    return f"""
    SELECT {name}, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, {name})::INTEGER AS list_position
    FROM (SELECT {value} AS {name} FROM {table}) WHERE {name} IS NOT NULL GROUP BY {name}
    """


def _fenced_durations_sql(table: str) -> str:
    return f"""
    SELECT *, q1 - 1.5::DOUBLE * (q3 - q1) AS low, q3 + 1.5::DOUBLE * (q3 - q1) AS high
    FROM (
        SELECT *, quantile_cont(days, 0.25) OVER w AS q1, quantile_cont(days, 0.5) OVER w AS median,
               quantile_cont(days, 0.75) OVER w AS q3
        FROM (SELECT *, left(atc5_code, 3) AS drug_class, therapy_intended_duration::DOUBLE AS days FROM {table})
        WHERE drug_class IS NOT NULL AND days IS NOT NULL
        WINDOW w AS (PARTITION BY drug_class)
    )
    """


def box_stats_sql(table: str) -> str:
    """Box-plot figures of the durations in a table."""
    return f"""
    SELECT drug_class, count(*) AS value_count, q1, median, q3,
           least(q1, min(days) FILTER (days >= low)) AS whisker_low,
           greatest(q3, max(days) FILTER (days <= high)) AS whisker_high,
           count(*) FILTER (days < low OR days > high) AS outlier_count
    FROM ({_fenced_durations_sql(table)}) GROUP BY drug_class, q1, median, q3
    """


def histogram_sql(table: str) -> str:
    """The histogram of the patient weights in a table."""
    return f"""
    SELECT bin::INTEGER AS bin, 15::DOUBLE * (bin - 1) AS lower_kg, 15::DOUBLE * bin AS upper_kg,
           count(patient_weight) AS frequency
    FROM range(1, 11) bins(bin)
    LEFT JOIN {table} ON patient_weight >= 15 * (bin - 1)
                     AND (patient_weight < 15 * bin OR bin = 10 AND patient_weight = 150)
    GROUP BY bins.bin
    """


def summary_sql(table: str) -> str:
    """The eight summary statistics of the five measures in a table."""
    measures = """
    COLUMNS(['patient_weight', 'patient_birth_weight', 'single_unit_dose', 'daily_doses', 'therapy_intended_duration'])
    """
    statistics = {
        "count": "count({})",
        "mean": "avg({})",
        "std": "stddev_samp({})",
        "min": "min({})",
        "25%": "quantile_cont({}, 0.25)",
        "50%": "quantile_cont({}, 0.5)",
        "75%": "quantile_cont({}, 0.75)",
        "max": "max({})",
    }
    return " UNION ALL ".join(
        f"SELECT '{label}' AS statistic, round_even({figure.format(f'{measures}::DOUBLE')}::DOUBLE, 2) FROM {table}"
        for label, figure in statistics.items()
    )


DRUG_CLASS_FREQUENCY = frequency_sql("treatments", "left(atc5_code, 3)", "drug_class")
PRESCRIPTION_TYPE_FREQUENCY = frequency_sql(
    "treatments", "prescription_type", "prescription_type"
)
GENDER_FREQUENCY = frequency_sql("outpatients", "gender", "gender")
DURATION_BOX_STATS = box_stats_sql("treatments")

DURATION_OUTLIERS = f"""
SELECT id AS treatment_id, exported_at, drug_class, therapy_intended_duration,
       if(days < low, 'low', 'high') AS side, if(days < low, low, high) AS fence
FROM ({_fenced_durations_sql("treatments")}) WHERE days < low OR days > high
"""

_PATIENT_WEIGHTS_CTE = """
WITH weighed AS (
    SELECT p.weight AS patient_weight, p.birth_weight AS patient_birth_weight, t.*
    FROM treatments t LEFT JOIN (SELECT DISTINCT * FROM outpatients) p ON p.id = t.outpatient_id
)
"""
WEIGHT_HISTOGRAM = _PATIENT_WEIGHTS_CTE + histogram_sql("weighed")
DESCRIBE_MEASURES = _PATIENT_WEIGHTS_CTE + summary_sql("weighed")

_JOINED_PATIENTS_CTE = f"""
WITH latest AS ({CURRENT_TREATMENTS}),
patients AS (
    SELECT p.*, u.medical_specialty_type, s.id_inquiry, s.id_institution, i.institution_id, i.country_code,
           (SELECT count(*) FROM latest WHERE outpatient_id = p.id) AS treatment_count
    FROM (SELECT DISTINCT * FROM outpatients) p
    LEFT JOIN (SELECT DISTINCT * FROM unit_registrations) u ON u.id = p.unit_registration_id
    LEFT JOIN surveys s ON s.id = u.survey_id
    LEFT JOIN institutions i ON i.institution_id = s.id_institution
),
placed AS (
    SELECT t.*, p.id_institution AS institution_id
    FROM latest t JOIN patients p ON p.id = t.outpatient_id WHERE p.id_institution IS NOT NULL
)
"""

PATIENT_RESEARCH_TABLE = f"""{_JOINED_PATIENTS_CTE}
SELECT id AS patient_id, age_group, gender, weight, medical_specialty_type, id_inquiry, institution_id, country_code,
       treatment_count, drug_codes, longest_duration
FROM patients LEFT JOIN (
    SELECT outpatient_id AS id, string_agg(DISTINCT atc5_code, ',' ORDER BY atc5_code) AS drug_codes,
           max(therapy_intended_duration) AS longest_duration
    FROM latest GROUP BY outpatient_id
) USING (id)
"""

PRESCRIBING_PREVALENCE = f"""{_JOINED_PATIENTS_CTE}
SELECT id_inquiry,
       CASE grouping(sub_region_code, iso) WHEN 0 THEN 'country' WHEN 1 THEN 'sub_region' ELSE 'world' END AS level,
       sub_region_code, iso AS country_iso, count(*) AS patients, count(*) FILTER (treatment_count > 0) AS treated,
       sum(treatment_count)::BIGINT AS treatments, treated / count(*) AS prevalence
FROM patients JOIN countries ON iso = country_code
GROUP BY id_inquiry, ROLLUP (sub_region_code, iso)
"""

PREVALENCE_TREND = f"""{_JOINED_PATIENTS_CTE}
SELECT *, lag(id_inquiry) OVER history AS previous_inquiry, lag(prevalence) OVER history AS previous_prevalence,
       CASE WHEN country_code IS NOT NULL
            THEN rank() OVER (PARTITION BY id_inquiry, country_code ORDER BY prevalence DESC)::INTEGER
       END AS country_rank
FROM (
    SELECT institution_id, id_inquiry, country_code, count(*) AS patients,
           count(*) FILTER (treatment_count > 0) / count(*) AS prevalence
    FROM patients WHERE institution_id IS NOT NULL GROUP BY ALL
)
WINDOW history AS (PARTITION BY institution_id ORDER BY id_inquiry)
"""

SYMPTOM_PRESCRIBING_RATES = f"""{_JOINED_PATIENTS_CTE}
SELECT symptom, age_group, count(*) AS patients, count(*) FILTER (treatment_count > 0) AS treated,
       treated / count(*) AS rate
FROM (
    SELECT DISTINCT id, age_group, treatment_count, regexp_replace(piece, '^ +| +$', '', 'g') AS symptom
    FROM (SELECT *, unnest(regexp_split_to_array(symptom_codes, '[,|]')) AS piece FROM patients)
)
WHERE symptom != '' GROUP BY symptom, age_group
"""

GUIDELINE_COMPLIANCE = f"""{_JOINED_PATIENTS_CTE}
SELECT *, yes_count / nullif(yes_count + no_count, 0) AS rate,
       sum(yes_count) OVER everywhere / nullif(sum(yes_count + no_count) OVER everywhere, 0) AS overall_rate
FROM (
    SELECT institution_id, indicator, count(*) FILTER (lower(answer) = 'yes') AS yes_count,
           count(*) FILTER (lower(answer) = 'no') AS no_count, count(*) - yes_count - no_count AS other_count
    FROM placed UNPIVOT INCLUDE NULLS (answer FOR indicator IN (COLUMNS('reason_in_notes|guideline')))
    GROUP BY institution_id, indicator
)
WINDOW everywhere AS (PARTITION BY indicator)
"""

INSTITUTION_DRUG_MIX = f"""{_JOINED_PATIENTS_CTE}
SELECT institution_id, atc5_code, count(*) AS treatments, (row_number() OVER ranking)::INTEGER AS drug_rank,
       count(*) / sum(count(*)) OVER own AS share,
       sum(count(*)) OVER ranking / sum(count(*)) OVER own AS cumulative_share
FROM placed WHERE atc5_code IS NOT NULL GROUP BY institution_id, atc5_code
WINDOW own AS (PARTITION BY institution_id), ranking AS (PARTITION BY institution_id ORDER BY count(*) DESC, atc5_code)
"""

TOP_DRUGS_PER_DIAGNOSIS = f"""
SELECT diagnosis_code,
       row_number() OVER (PARTITION BY diagnosis_code ORDER BY count(*) DESC, atc5_code)::INTEGER AS drug_rank,
       label AS diagnosis_label, atc5_code, count(*) AS treatments,
       count(*) / sum(count(*)) OVER (PARTITION BY diagnosis_code) AS share
FROM ({CURRENT_TREATMENTS}) JOIN code_lists ON list_name = 'diagnosis' AND code = diagnosis_code
WHERE atc5_code IS NOT NULL GROUP BY diagnosis_code, label, atc5_code QUALIFY drug_rank <= 5
"""

CO_PRESCRIPTION_PAIRS = f"""
WITH given AS (
    SELECT outpatient_id, atc5_code, count(*) OVER (PARTITION BY atc5_code) AS recipients
    FROM ({CURRENT_TREATMENTS}) WHERE outpatient_id IS NOT NULL AND atc5_code IS NOT NULL
    GROUP BY outpatient_id, atc5_code
)
SELECT a.atc5_code AS drug_a, b.atc5_code AS drug_b, count(*) AS patients, a.recipients AS patients_a,
       b.recipients AS patients_b,
       count(*) * (SELECT count(DISTINCT outpatient_id) FROM given) / (a.recipients * b.recipients) AS lift
FROM given a JOIN given b ON a.outpatient_id = b.outpatient_id AND a.atc5_code < b.atc5_code
GROUP BY a.atc5_code, b.atc5_code, a.recipients, b.recipients
"""

_WEIGHT_NORMALIZED_DOSES = f"""
SELECT t.id AS treatment_id, atc5_code, age_group, weight,
       single_unit_dose::DOUBLE * daily_doses::DOUBLE * if(lower(dose_unit) = 'g', 1000, 1) AS daily_mg,
       daily_mg / weight::DOUBLE AS mg_per_kg
FROM ({CURRENT_TREATMENTS}) t JOIN (SELECT DISTINCT * FROM outpatients) p ON p.id = t.outpatient_id
WHERE atc5_code IS NOT NULL AND lower(dose_unit) IN ('mg', 'g')
  AND single_unit_dose > 0 AND daily_doses > 0 AND weight > 0
"""

WEIGHT_DOSE_CORRELATION = f"""
SELECT atc5_code, age_group, count(*) AS treatments,
       CASE WHEN count(DISTINCT weight) > 1 AND count(DISTINCT daily_mg) > 1
            THEN round(corr(weight::DOUBLE, daily_mg), 6) END AS correlation,
       median(mg_per_kg) AS median_mg_per_kg
FROM ({_WEIGHT_NORMALIZED_DOSES}) GROUP BY atc5_code, age_group
"""

DOSE_OUTLIERS = f"""
SELECT * EXCLUDE (q1, q3, low, high), if(mg_per_kg < low, 'low', 'high') AS side,
       if(mg_per_kg < low, low, high) AS fence
FROM (
    SELECT *, quantile_cont(mg_per_kg, 0.25) OVER peers AS q1, quantile_cont(mg_per_kg, 0.75) OVER peers AS q3,
           q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
    FROM ({_WEIGHT_NORMALIZED_DOSES}) WINDOW peers AS (PARTITION BY atc5_code, age_group)
)
WHERE mg_per_kg < low OR mg_per_kg > high
"""
