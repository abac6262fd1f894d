"""salesmart: a Spark-native sales warehouse and customer analytics library.

Raw CRM and ERP extracts are loaded into bronze tables, cleansed into silver
tables, joined into a star schema (two dimensions and a line-level fact) and
checked with declarative data-quality rules.  Cohort, retention, customer,
product and sales-trend reports are computed from the star.  Everything runs
as DataFrame plans on Spark's built-in operators.
"""

from salesmart.session import build_session, ensure_checkpoint_dir, new_scratch_dir

__all__ = ["build_session", "ensure_checkpoint_dir", "new_scratch_dir"]
