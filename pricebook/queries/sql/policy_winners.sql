SELECT * EXCLUDE (stage, contest) FROM ${policy_stages} WHERE stage = 6
