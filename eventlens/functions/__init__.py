"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from eventlens.functions.columns import *
