"""Models trained on the login log and role memberships."""
