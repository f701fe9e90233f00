SELECT org_code, "Org" FROM labels
