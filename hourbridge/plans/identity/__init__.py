"""Identity resolution jobs that link tracker accounts to employees."""
