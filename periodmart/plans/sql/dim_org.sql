SELECT org_code, current_parent_org, current_org_name FROM dim
