"""DataFrame operators: ordering, sampling, metrics, policy evaluation, sizing and audits."""
