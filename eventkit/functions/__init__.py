"""Column expressions: built-in Spark functions composed into the
domain's scalar rules, so they stay inside whole-stage code generation."""
