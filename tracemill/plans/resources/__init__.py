"""Resource requests and usage by task, job and user."""
