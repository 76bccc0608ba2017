SELECT research_group_name, research_group_contact_name, research_group_contact_phone, sourcing, st
FROM export, research_group_link JOIN ship_to USING (st)
WHERE research_group_link.updated_date >= since OR ship_to.updated_date >= since
