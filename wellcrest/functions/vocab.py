"""Fixed vocabularies and model constants of the wellbeing study.

These values define the study's categories and must stay exactly as written:
the labels are matched by equality and the list orders drive cyclic choices.
"""

from __future__ import annotations

# Company sizes, in the study's canonical order.
SIZES = ["Startup", "Mid-size", "Large", "MNC"]

# Work modes accepted in the survey.
WORK_MODES = ["Remote", "Hybrid", "Onsite"]

# Columns every survey export must carry.
SURVEY_REQUIRED_COLUMNS = [
    "age", "gender", "job_role", "experience_years", "company_size", "work_mode",
    "work_hours_per_week", "overtime_hours", "meetings_per_day", "deadlines_missed",
    "job_satisfaction", "manager_support", "work_life_balance", "sleep_hours",
    "physical_activity_days", "screen_time_hours", "caffeine_intake",
    "social_support_score", "has_therapy", "stress_level", "anxiety_score",
    "depression_score", "burnout_score", "burnout_level", "seeks_professional_help",
]

# Survey columns that may never be null.
SURVEY_CRITICAL_COLUMNS = ["job_role", "company_size", "work_mode", "burnout_score"]

# The twelve columns of a company catalogue, in order.
CATALOG_COLUMNS = [
    "company_id", "company_alias", "company_size", "supported_roles", "primary_segment",
    "remote_policy", "country", "city", "region", "latitude", "longitude", "timezone",
]

# Business segments, cycled over companies in register order.
SEGMENTS = [
    "SaaS", "Fintech", "Healthtech", "Retail Tech", "Cloud Services", "Data Platforms",
    "Cybersecurity", "Enterprise Software",
]

# Remote-work policies per company size, cycled over companies of that size.
REMOTE_POLICIES = {
    "Startup": ["Remote-first", "Hybrid-flex"],
    "Mid-size": ["Hybrid-flex", "Office-optional", "Remote-first"],
    "Large": ["Hybrid-standard", "Office-optional"],
    "MNC": ["Hybrid-standard", "Regional-policy"],
}

# Role portfolios of Startup and Mid-size companies, cycled in this order.
ROLE_PORTFOLIOS = [
    ["Backend Developer", "DevOps", "Frontend Developer", "QA Engineer", "Software Engineer"],
    ["Backend Developer", "Data Scientist", "ML Engineer", "Product Manager", "Software Engineer"],
    ["Backend Developer", "Frontend Developer", "Product Manager", "QA Engineer", "Software Engineer"],
    ["Data Scientist", "DevOps", "ML Engineer", "QA Engineer", "Software Engineer"],
]

# Sizes whose companies support every surveyed role.
FULL_PORTFOLIO_SIZES = ["Large", "MNC"]

# Location weight column per company size.
LOCATION_WEIGHT_COLUMNS = {
    "Startup": "weight_startup",
    "Mid-size": "weight_midsize",
    "Large": "weight_large",
    "MNC": "weight_mnc",
}

# Assignment weight endpoints (first, last) per size; other sizes draw uniformly.
ASSIGN_WEIGHT_ENDS = {"Startup": (14, 7), "MNC": (11, 9)}
ASSIGN_WEIGHT_DEFAULT = (10, 10)

# Seeds of the repeatable draws.
ASSIGN_SEED = 20260622
CONTEXT_SEED = 20260623

# Intervention types, in the order used to cycle over slots, with report labels.
INTERVENTION_TYPES = [
    "Manager enablement",
    "Meeting load reduction",
    "Focus time program",
    "Mental health support",
    "Overtime control",
    "Recovery and sleep campaign",
    "Workload triage",
    "Flexible schedule reset",
]
INTERVENTION_TYPE_LABELS = {
    "Manager enablement": "Liderazgo y soporte manager",
    "Meeting load reduction": "Reduccion de reuniones",
    "Focus time program": "Tiempo protegido de foco",
    "Mental health support": "Apoyo en salud mental",
    "Overtime control": "Control de horas extra",
    "Recovery and sleep campaign": "Recuperacion y descanso",
    "Workload triage": "Priorizacion de carga",
    "Flexible schedule reset": "Ajuste de flexibilidad horaria",
}

# Intervention statuses with report labels; "active" means Active or Planned.
STATUS_LABELS = {
    "Active": "Activa",
    "Planned": "Planificada",
    "Completed": "Completada",
    "Paused": "Pausada",
}
ACTIVE_STATUSES = ["Active", "Planned"]

# Experience bands, closed on the right: (lower bound exclusive, upper bound inclusive, label).
EXPERIENCE_BANDS = [
    (-0.01, 2.0, "0-2 junior"),
    (2.0, 5.0, "3-5 intermedia"),
    (5.0, 8.0, "6-8 senior"),
    (8.0, None, "9+ muy experimentada"),
]

# Intervention coverage bands in percent, closed on the right.
COVERAGE_BANDS = [
    (-0.1, 1.0, "Sin cobertura"),
    (1.0, 45.0, "Baja"),
    (45.0, 70.0, "Media"),
    (70.0, 100.0, "Alta"),
]

# Burnout labels in report order.
BURNOUT_LEVELS = ["Low", "Moderate", "High"]

# Risk segment names by high-risk flag.
SEGMENT_HIGH = "High operational risk"
SEGMENT_LOWER = "Lower operational risk"

# Risk-delta categories: at or below -2 points, within +-2, above 2.
RISK_CATEGORY_LOW = "Bajo el promedio"
RISK_CATEGORY_SIMILAR = "Similar al promedio"
RISK_CATEGORY_HIGH = "Sobre el promedio"

# Action status by active intervention count.
ACTION_WITH = "Con acciones"
ACTION_WITHOUT = "Sin acciones"

# Risk drivers: (label, survey column, story).
RISK_DRIVERS = [
    ("Balance vida-trabajo", "work_life_balance", "recuperacion"),
    ("Soporte manager", "manager_support", "soporte"),
    ("Horas de sueno", "sleep_hours", "recuperacion"),
    ("Horas semanales", "work_hours_per_week", "carga"),
    ("Horas extra", "overtime_hours", "carga"),
    ("Estres percibido", "stress_level", "carga"),
]

# Metrics of the long monthly trend: (metric name, trend column).
TREND_METRICS = [
    ("Presion deadlines", "deadline_pressure_index"),
    ("Engagement", "pulse_engagement_score"),
    ("Horas extra", "avg_overtime_hours"),
]

# Months covered by modelled operations.
OPERATIONS_FIRST_MONTH = "2025-07"
OPERATIONS_LAST_MONTH = "2026-06"

# Seasonal pressure added per month, July first.
SEASONALITY = [0.02, 0.01, 0.03, 0.04, 0.08, 0.10, 0.05, 0.02, 0.04, 0.06, 0.09, 0.11]

# Monthly cost multiplier per company size.
COST_MULTIPLIER = {"Startup": 0.75, "Mid-size": 1.0, "Large": 1.45, "MNC": 1.85}

# Size of the stress scatter sample and of the two ranked report tables.
STRESS_SAMPLE_SIZE = 6000
TOP_RISK_LIMIT = 12
EXECUTIVE_LIMIT = 50
