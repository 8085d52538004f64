"""Reusable DataFrame transformations. Each handles any number of days in one plan and tolerates hot keys."""
