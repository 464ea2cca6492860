-- Contacts joined by shared identifiers, by following every chain of links.
WITH RECURSIVE claims AS (
    SELECT contact_id, 'user' AS kind, user_id AS identifier FROM crm_contacts WHERE user_id <> ''
    UNION ALL
    SELECT contact_id, 'email', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM crm_contacts
    WHERE email LIKE '%@%'
    UNION ALL
    SELECT contact_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM crm_contacts
    WHERE len(digits) >= 8
), reachable AS (
    SELECT contact_id, contact_id AS other_id FROM crm_contacts
    UNION
    SELECT r.contact_id, theirs.contact_id
    FROM reachable r
    JOIN claims mine ON mine.contact_id = r.other_id
    JOIN claims theirs USING (kind, identifier)
)
SELECT r.contact_id, min(other_id) AS person_id, count(DISTINCT other_id) AS nb_contacts,
    count(DISTINCT conversation_id) AS nb_conversations
FROM reachable r
JOIN crm_contacts other ON other.contact_id = r.other_id
LEFT JOIN conversation_requests asked ON asked.user_id = nullif(other.user_id, '')
GROUP BY r.contact_id
