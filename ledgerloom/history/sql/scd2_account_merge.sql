SELECT * FROM account_versions
