"""Readers, current-record selection and stage-table exchange."""
