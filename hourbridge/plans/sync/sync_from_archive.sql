FROM ${sync_announced_run}
