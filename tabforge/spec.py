"""Column roles of a labelled table and everything derived from them.

One :class:`TableSpec` names the key, target, numeric, dictionary-coded,
indexed and ignored columns of a table.  The training schema, the scoring
schema, the feature-slot order and the preparation stages are all derived
from it, so the roles are written down exactly once.

``ATTRITION`` is the specification of the HR attrition table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

INT = "int"
STRING = "string"


@dataclass(frozen=True)
class TableSpec:
    """Roles of the columns of one labelled table.

    ``columns`` is the training layout in declared order as ``(name, type)``
    pairs, with ``type`` ``"int"`` or ``"string"``.  The scoring layout is the
    same order without ``target``.
    """

    columns: tuple[tuple[str, str], ...]
    target: str
    dictionary: tuple[str, ...]
    indexed: tuple[str, ...]
    ignored: tuple[str, ...] = ()
    index_suffix: str = "_Idx"
    default_codes: dict[str, dict[str, int]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def scoring_columns(self) -> list[tuple[str, str]]:
        return [(n, t) for n, t in self.columns if n != self.target]

    @property
    def scoring_names(self) -> list[str]:
        return [n for n, _ in self.scoring_columns]

    @property
    def int_features(self) -> list[str]:
        """INT columns that feed the model, in declared order."""
        return [n for n, t in self.scoring_columns if t == INT and n not in self.ignored]

    @property
    def slot_columns(self) -> list[str]:
        """Source column of every feature slot, in slot order.

        INT and dictionary-coded columns keep their declared order; the
        indexed columns follow at the end, in declared order.
        """
        front = [
            n
            for n, t in self.scoring_columns
            if n not in self.ignored and n not in self.indexed and (t == INT or n in self.dictionary)
        ]
        return front + list(self.indexed)

    @property
    def assembler_inputs(self) -> list[str]:
        """Columns the vector assembler reads, after encoding and indexing."""
        return [self.index_col(c) if c in self.indexed else c for c in self.slot_columns]

    def index_col(self, name: str) -> str:
        return name + self.index_suffix

    def role(self, name: str) -> str:
        if name in self.indexed:
            return "indexed"
        if name in self.dictionary:
            return "dictionary"
        if name == self.target:
            return "target"
        if name in self.ignored:
            return "ignored"
        return "numeric"

    def type_of(self, name: str) -> str:
        return dict(self.columns)[name]

    def training_schema(self) -> T.StructType:
        return _struct(self.columns)

    def scoring_schema(self) -> T.StructType:
        return _struct(self.scoring_columns)


def _struct(cols) -> T.StructType:
    kinds = {INT: T.IntegerType(), STRING: T.StringType()}
    return T.StructType([T.StructField(n, kinds[t], True) for n, t in cols])


# Training layout of the HR attrition table, in declared (CSV) order.
ATTRITION_COLUMNS = (
    ("Age", INT),
    ("Attrition", STRING),
    ("BusinessTravel", STRING),
    ("DailyRate", INT),
    ("Department", STRING),
    ("DistanceFromHome", INT),
    ("Education", INT),
    ("EducationField", STRING),
    ("EmployeeCount", INT),
    ("EmployeeNumber", INT),
    ("EnvironmentSatisfaction", INT),
    ("Gender", STRING),
    ("HourlyRate", INT),
    ("JobInvolvement", INT),
    ("JobLevel", INT),
    ("JobRole", STRING),
    ("JobSatisfaction", INT),
    ("MaritalStatus", STRING),
    ("MonthlyIncome", INT),
    ("MonthlyRate", INT),
    ("NumCompaniesWorked", INT),
    ("Over18", STRING),
    ("OverTime", STRING),
    ("PercentSalaryHike", INT),
    ("PerformanceRating", INT),
    ("RelationshipSatisfaction", INT),
    ("StandardHours", INT),
    ("StockOptionLevel", INT),
    ("TotalWorkingYears", INT),
    ("TrainingTimesLastYear", INT),
    ("WorkLifeBalance", INT),
    ("YearsAtCompany", INT),
    ("YearsInCurrentRole", INT),
    ("YearsSinceLastPromotion", INT),
    ("YearsWithCurrManager", INT),
)

# Fixed dictionaries of the attrition table (source value -> code).  The
# code_maps table carries the same values; these are used when no such
# table is given.
ATTRITION_CODES = {
    "Attrition": {"No": 0, "Yes": 1},
    "OverTime": {"No": 0, "Yes": 1},
    "Gender": {"Male": 0, "Female": 1},
    "MaritalStatus": {"Single": 0, "Divorced": 1, "Married": 2},
    "BusinessTravel": {"Non-Travel": 0, "Travel_Rarely": 1, "Travel_Frequently": 2},
}

ATTRITION = TableSpec(
    columns=ATTRITION_COLUMNS,
    target="Attrition",
    dictionary=("OverTime", "Gender", "MaritalStatus", "BusinessTravel"),
    indexed=("Department", "EducationField", "JobRole"),
    ignored=("Over18",),
    default_codes=ATTRITION_CODES,
)
