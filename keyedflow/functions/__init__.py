"""Column expressions shared by the jobs."""

from keyedflow.functions.fields import (
    decimal_number,
    split_fields,
    whole_number,
)
from keyedflow.functions.render import java_double_text

__all__ = ["decimal_number", "java_double_text", "split_fields", "whole_number"]
