"""Orchestration for the modelling study, which chains the jobs and resumes after an interruption."""
