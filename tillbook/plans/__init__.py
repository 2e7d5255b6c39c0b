"""Multi-step jobs that load the shop database and publish derived datasets."""
