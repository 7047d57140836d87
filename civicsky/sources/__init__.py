"""Read landed feeds and manage tables on shared storage."""
