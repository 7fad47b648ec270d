"""Data quality: reusable checks, the two standard suites, the pre-publish quality gate and audits."""
