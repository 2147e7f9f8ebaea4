"""Editorial analyses of outlets, trends and stories."""
