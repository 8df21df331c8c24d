"""Warehouse tables that are updated incrementally as deliveries arrive. All jobs are idempotent and resumable."""
